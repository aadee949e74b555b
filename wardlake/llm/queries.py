"""Report queries that each run one operator, with default settings, on a full table in a corpus directory.

The directory contains ``documents``, ``benchmark``, ``labels`` and ``conversations`` as ``<name>.parquet``. Reports
return digests instead of long texts so that runs are cheap to compare. Their scratch data is retained until the
process exits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.chat import format_conversations
from wardlake.llm.chat_digests import digest_conversations
from wardlake.llm.chat_templates import TAGGED_TEMPLATE
from wardlake.llm.decontamination import find_leaks
from wardlake.llm.frames import text_or_empty
from wardlake.llm.jaccard_join import cluster_near_duplicates
from wardlake.llm.language_model import score_texts, train_model
from wardlake.llm.licenses import scan_licenses
from wardlake.llm.line_dedup import drop_common_lines, index_lines
from wardlake.llm.mixing import (
    plan_mix,
    assign_round_robin_weights,
    with_repeats,
    with_word_counts,
)
from wardlake.llm.quality_classifier import score_quality, train_classifier
from wardlake.llm.quality_rules import apply_host_rules, apply_page_rules
from wardlake.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    train_randomness,
)
from wardlake.session import limit_arrow_batch_size
from wardlake.sources.inputs import input_path
from wardlake.sources.scratch import Scratch


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(input_path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with source weights 3, 1 and 2 assigned round-robin."""
    scratch = Scratch(spark).until_exit()
    doc_sizes = scratch.hold(
        with_word_counts(read_table(spark, data_dir, "documents")).select(
            "doc_id", "source", "size"
        )
    )
    mixed = with_repeats(
        doc_sizes,
        plan_mix(doc_sizes, assign_round_robin_weights(doc_sizes, scratch), scratch),
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status and best-matching benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    scanned = find_leaks(
        _read_texts(spark, data_dir), benchmark, Scratch(spark).until_exit()
    )
    best_match = F.get("leaks", 0)
    return scanned.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.zeroifnull(best_match["similarity"]).alias("similarity"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, then compute digests of the turns and training text parsed back from the output."""
    return digest_conversations(format_conversations(turns, TAGGED_TEMPLATE))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices, with the license and coverage of the highest-coverage match."""
    by_coverage = F.transform(
        "licenses",
        lambda notice: F.struct(*(notice[n].alias(n) for n in ("coverage", "license"))),
    )
    best_match = F.array_max(by_coverage)
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_notices"),
        best_match["license"].alias("license"),
        F.zeroifnull(best_match["coverage"]).alias("coverage"),
        _format_spans(F.col("licenses"), "license").alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the regex-matched spans, and all spans."""
    docs = _read_texts(spark, data_dir)

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    regex_spans = F.filter("secrets", lambda span: span["kind"] != "random")
    return find_secrets(docs, train_randomness(generate_labelled_samples(docs))).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(_format_spans(regex_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
        count_secrets("random"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    docs = _read_texts(spark, data_dir)
    cleaned = drop_common_lines(docs, index_lines(docs, Scratch(spark).until_exit()))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document. Labels for a third of the documents are held out."""
    is_held_out = _in_fold(1, of=3)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    docs = _read_texts(spark, data_dir)
    scored = score_quality(docs, train_classifier(docs, labels))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(
        _read_texts(spark, data_dir), Scratch(spark).until_exit()
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on the corpus and score each document. A seventh of the documents are held out."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _in_fold(2, of=7)
    model = train_model(docs.filter(~is_held_out), Scratch(spark).until_exit())
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and the results of the page and host rules."""
    pages = apply_page_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    evaluated_pages = apply_host_rules(pages.drop("text"), Scratch(spark).until_exit())
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_pages.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "page_failed",
        "host_failure_rate",
        "host_rejected",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` cast to a string. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )
