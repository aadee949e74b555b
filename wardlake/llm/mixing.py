"""Mix sources according to target weights, with a cap on the number of epochs per source.

Targets are computed by capped water-filling. Each source is repeated in full for every whole epoch of its target,
and a seeded sample of its documents covers the remaining fractional epoch. Planning uses only document sizes and
produces one row per source, so text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.frames import WORD_PATTERN, text_or_empty, join_source_attributes
from wardlake.operators.running import running_sum
from wardlake.sources.scratch import Scratch

_SAMPLE_KEY_BITS = 52
_DOCUMENTS_PER_BLOCK = 100_000
_MIN_BLOCKS = 256
# Stride of monotonically_increasing_id() between consecutive partitions.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: the target size is ``budget`` times the corpus word count, with ``max_epochs`` as a source cap."""

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add ``size``, the word count of each text (0 for null text)."""
    return docs.withColumn(
        "size", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    )


def assign_round_robin_weights(
    docs: DataFrame, scratch: Scratch, pattern: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in source code point order with nulls last.

    Ranks are computed within each sorted partition and offset by the row count of the preceding partitions.
    """
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    indexed = scratch.hold(
        sorted_sources.withColumn("place", F.monotonically_increasing_id())
    )
    ranked = running_sum(
        indexed.withColumn("rank", F.lit(1)),
        [],
        F.col("place"),
        ["rank"],
        _IDS_PER_PARTITION,
    )
    return ranked.select(
        "source",
        F.lit(list(pattern))[(F.col("rank") - 1) % len(pattern)].alias("weight"),
    )


def plan_mix(
    sized_docs: DataFrame,
    weights: DataFrame,
    scratch: Scratch,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Compute the ``source_size``, ``target`` word count and sampling parameters for each ``source``.

    ``sized_docs`` has a ``doc_id``, ``source`` and ``size`` per document, and is scanned several times. Each source
    is repeated ``whole_epochs`` times, and documents with a sample key up to ``last_draw`` are included once more.
    The result is within half a document of the target. Null is treated as a regular source. Multiple weights for a
    source are summed, and a source without a positive weight gets a target of 0. If every source reaches its cap,
    the mix falls short of the budget.
    """
    sizes_and_weights = sized_docs.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = scratch.hold(
        sizes_and_weights.groupBy("source").agg(
            F.zeroifnull(F.sum("size")).alias("source_size"),
            F.count("size").alias("documents"),
            F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
        )
    )
    total_words, max_docs = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.max("documents"))
    ).first()
    cap = F.col("source_size") * float(config.max_epochs)
    target = F.least(
        cap,
        F.col("weight")
        * _solve_words_per_weight(sources, cap, config.budget * total_words),
    )
    whole_epochs = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    targets = sources.select(
        "source",
        "source_size",
        target.alias("target"),
        whole_epochs.alias("whole_epochs"),
    )
    cutoffs = _find_sampling_cutoffs(
        sized_docs,
        targets,
        config.seed,
        max(max_docs // _DOCUMENTS_PER_BLOCK, _MIN_BLOCKS),
    )
    join_condition = F.col("source").eqNullSafe(F.col("sampled"))
    return scratch.hold(targets.join(cutoffs, join_condition, "left").drop("sampled"))


def with_repeats(
    sized_docs: DataFrame, plan: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Join each document to its source's plan and add ``repeats`` (copies in the mix) and ``taken`` (total words).

    Documents with no words get 0 repeats. Rows of a source with the same id and size share a sample key.
    """
    in_sample = F.coalesce(_sample_key(config.seed) <= F.col("last_draw"), F.lit(False))
    repeats = F.when(
        F.col("size") > 0, F.col("whole_epochs") + in_sample.cast("long")
    ).otherwise(0)
    return join_source_attributes(sized_docs, plan).withColumns(
        {"repeats": repeats, "taken": repeats * F.col("size")}
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scratch: Scratch,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Return the mixed corpus with one row per document repeat, numbered by a zero-based ``epoch`` column."""
    sized_docs = with_word_counts(
        docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    )
    plan = plan_mix(
        scratch.hold(sized_docs.select("doc_id", "source", "size")),
        weights,
        scratch,
        config,
    )
    epochs = F.posexplode(
        F.array_repeat(F.lit(True), F.col("repeats").cast("int"))
    ).alias("epoch", "is_taken")
    repeated = with_repeats(sized_docs, plan, config).select("document", epochs)
    return repeated.select(
        F.col("document").withField("epoch", F.col("epoch")).alias("document")
    ).select("document.*")


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for words per unit of weight by clamping capped sources and redistributing the rest until convergence."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_level = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _sample_key(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "size"), 64 - _SAMPLE_KEY_BITS
    )


def _find_sampling_cutoffs(
    sized_docs: DataFrame, targets: DataFrame, seed: int, n_blocks: int
) -> DataFrame:
    """Find each source's sample key cutoff, where the cumulative size best matches its fractional epoch."""
    sizes_by_key = sized_docs.groupBy(
        F.struct("source").alias("key"), _sample_key(seed).alias("draw")
    ).agg(
        F.min("doc_id").alias("doc_id"),
        F.sum("size").alias("size"),
        F.sum("size").alias("reached"),
    )
    cumulative_sizes = running_sum(
        sizes_by_key,
        ["key"],
        F.col("draw"),
        ["reached"],
        2**_SAMPLE_KEY_BITS // n_blocks,
    )
    remaining_words = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    with_targets = join_source_attributes(
        cumulative_sizes.withColumn("source", F.col("key.source")), targets
    )
    sample = with_targets.filter(F.col("reached") - F.col("size") / 2 < remaining_words)
    return sample.groupBy(F.col("source").alias("sampled")).agg(
        F.max("draw").alias("last_draw")
    )
