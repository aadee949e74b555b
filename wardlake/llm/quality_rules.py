"""Page-level quality rules and host-level filtering by page failure rate, implemented entirely in Spark SQL.

The observed failure rate is noisy for hosts with few pages. Each rate is therefore shrunk towards a beta prior
fitted to all hosts, and a host is rejected only if its smoothed rate exceeds the threshold. The host is read from the
``source`` column; for web pages, populate it with ``extract_host("url")``.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    join_source_attributes,
)
from wardlake.sources.scratch import Scratch

SYMBOL_PATTERN = "[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}{2,}"
WINDOW_WORDS = 3

# Minimum and maximum prior strength, as a pseudo-count of pages, regardless of the variance between hosts.
_PRIOR_PAGES_BOUNDS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for accepting pages and hosts. Percentages are relative to the word count or line count."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 25
    max_capitals_percent: int = 50
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """A beta prior on host failure rates, parameterized by its ``mean`` and a pseudo-count of ``pages``."""

    mean: float
    pages: float


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL column, stripping ``www.``. Return null if there is no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url_col, F.lit("HOST"))), r"^www\.", ""
    )


def apply_page_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add text statistics and failure flags. Null text is treated as empty: it has zero counts and fails as too short.

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` and ``n_capitals`` (uppercase runs);
    * ``n_lines`` (lines containing a word) and ``n_dup_lines`` (duplicates of an earlier line);
    * ``n_repeat_words``: words covered by a repeated three-word window, including its first occurrence;
    * ``base_failed``: too short or too repetitive. ``page_failed``: ``base_failed``, or over any other threshold.
    """
    stats = let(text_or_empty(), _compute_text_stats)

    def exceeds_percent(
        count_col: str, max_percent: int, total_col: str = "n_words"
    ) -> Column:
        return 100 * F.col(count_col) > max_percent * F.col(total_col)

    base_failed = (F.col("n_words") < thresholds.min_words) | exceeds_percent(
        "n_repeat_words", thresholds.max_repeat_percent
    )
    page_failed = (
        base_failed
        | exceeds_percent("n_symbols", thresholds.max_symbol_percent)
        | exceeds_percent("n_capitals", thresholds.max_capitals_percent)
        | exceeds_percent("n_dup_lines", thresholds.max_dup_line_percent, "n_lines")
    )
    return with_struct_fields(docs, stats).withColumns(
        {"base_failed": base_failed, "page_failed": page_failed}
    )


def apply_host_rules(
    pages: DataFrame,
    scratch: Scratch,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``host_failure_rate`` (smoothed), ``host_rejected`` and ``kept`` to the output of ``apply_page_rules``.

    A page is kept if it passes and its host is not rejected. Every row counts as a page. Pages with a null host get
    a null host rate and are subject only to the page rules. The input is materialized to scratch storage so that the
    page rules are evaluated only once; drop unneeded columns before calling.
    """
    pages = scratch.hold(pages)
    host_stats = scratch.hold(
        pages.groupBy("source").agg(
            F.count("*").alias("pages"), F.count_if("page_failed").alias("failures")
        )
    )
    has_host = F.col("source").isNotNull()
    prior = fit_prior(host_stats.filter(has_host))
    smoothed_rate = F.when(
        has_host,
        (F.col("failures") + prior.mean * prior.pages) / (F.col("pages") + prior.pages),
    )
    is_rejected = has_host & (smoothed_rate > thresholds.max_host_failure_rate)
    host_results = host_stats.select(
        "source",
        smoothed_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )
    return join_source_attributes(pages, host_results).withColumn(
        "kept", ~F.col("page_failed") & ~F.col("host_rejected")
    )


def filter_by_quality(
    docs: DataFrame,
    scratch: Scratch,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass both the page and host rules, unchanged. No text is written to scratch storage."""
    join_key = F.struct(
        "doc_id", F.xxhash64("source", F.isnull("source"), "text").alias("content")
    ).alias("identity")
    pages = apply_page_rules(
        docs.select("doc_id", "source", "text", join_key), thresholds
    )
    evaluated_pages = apply_host_rules(
        pages.select("doc_id", "source", "identity", "page_failed"), scratch, thresholds
    )
    keyed_docs = docs.select(join_key, F.struct("*").alias("document"))
    return keyed_docs.join(
        evaluated_pages.filter("NOT kept"), "identity", "left_anti"
    ).select("document.*")


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``pages`` counts using the method of moments.

    Hosts are weighted equally so that a large host does not dominate. The variance of their rates is modelled as the
    sampling variance at their sizes, plus a fraction ``1 / (prior pages + 1)`` of the remaining Bernoulli variance.
    """
    rate = F.col("failures") / F.col("pages")
    mean, variance, mean_inverse_pages = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("pages"))
    ).first()
    min_pages, max_pages = _PRIOR_PAGES_BOUNDS
    if not variance or mean_inverse_pages == 1:
        return BetaPrior(mean or 0.0, min_pages)
    overdispersion = (variance / (mean * (1 - mean)) - mean_inverse_pages) / (
        1 - mean_inverse_pages
    )
    return BetaPrior(
        mean,
        (
            min(max(1 / overdispersion - 1, min_pages), max_pages)
            if overdispersion > 0
            else max_pages
        ),
    )


def _compute_text_stats(text: Column) -> Column:
    def build_stats(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(UPPERCASE_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(words), _count_words_in_repeats),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = F.array_remove(F.split(text, WHITESPACE_PATTERN), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(F.struct(words.alias("words"), lines.alias("lines")), build_stats)


def _window_hashes(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(
            word, *(F.get(words, i + offset) for offset in range(1, WINDOW_WORDS))
        ),
    )


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count words in repeated windows. Sorting avoids quadratic comparisons and is skipped if nothing repeats."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = F.get(sorted_windows, i - 1)
            next_window = F.get(sorted_windows, i + 1)
            return (window["hash"] == prev_window["hash"]) | (
                window["hash"] == next_window["hash"]
            )

        def get_positions(window: Column) -> Column:
            return F.array(*(window["at"] + offset for offset in range(WINDOW_WORDS)))

        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(F.filter(sorted_windows, is_duplicate), get_positions)
                )
            )
        )

    indexed_windows = F.transform(
        hashes,
        lambda window_hash, i: F.struct(window_hash.alias("hash"), i.alias("at")),
    )
    all_unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_unique, 0).otherwise(
        let(F.sort_array(indexed_windows), count_covered_words)
    )
