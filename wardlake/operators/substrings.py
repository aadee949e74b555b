"""Substring joins between a table of texts and a table of terms, using only equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import unnest
from wardlake.operators.lookup import lookup, drop_null_keys

# Each term is split into n-grams of the first of these lengths that does not exceed its own.
_NGRAM_LENGTHS = (8, 4, 2, 1)


def join_on_substring(
    df: DataFrame,
    text_col: str,
    terms_df: DataFrame,
    term_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Inner-join each row of ``df`` to the distinct terms that share its ``keys`` and occur in its ``text_col``.

    No broadcast or cross join is needed, so both tables can be arbitrarily large. Null and empty
    terms never match. Both tables are scanned more than once.
    """
    matches_df = find_candidate_terms(df, text_col, terms_df, term_col, keys).filter(
        F.contains(text_col, term_col)
    )
    return lookup(df, matches_df, [*keys, text_col], "inner")


def find_candidate_terms(
    df: DataFrame,
    text_col: str,
    terms_df: DataFrame,
    term_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct combinations of ``keys``, text and term that need a full substring check.

    Texts and terms are split in full into overlapping n-grams. Each term joins only to texts containing its rarest
    n-gram, the one found in the fewest texts. This keeps common n-grams from inflating the candidate set.
    """

    def explode_ngrams(source_df: DataFrame, column: str, ngrams: Column) -> DataFrame:
        # Carry a hash instead of the full text, or a long text would be shuffled once per character.
        exploded_df = unnest(
            _distinct_non_null(source_df, [column]), F.array_distinct(ngrams), "_piece"
        )
        return exploded_df.select(F.xxhash64(column).alias("_hash"), "_piece")

    def join_ngrams(
        source_df: DataFrame, column: str, ngrams_df: DataFrame
    ) -> DataFrame:
        hashed_df = _distinct_non_null(source_df, [*keys, column]).withColumn(
            "_hash", F.xxhash64(column)
        )
        return lookup(hashed_df, ngrams_df, ["_hash"], "inner").drop("_hash")

    text_ngrams_df = explode_ngrams(
        df, text_col, F.concat(*(_char_ngrams(text_col, n) for n in _NGRAM_LENGTHS))
    )
    term_ngrams = F.coalesce(
        *(
            F.when(F.length(term_col) >= n, _char_ngrams(term_col, n))
            for n in _NGRAM_LENGTHS
        )
    )
    counts_df = lookup(
        explode_ngrams(terms_df, term_col, term_ngrams),
        text_ngrams_df.groupBy("_piece").count(),
        ["_piece"],
    )
    rarest_df = counts_df.groupBy("_hash").agg(
        F.min_by("_piece", F.struct("count", "_piece")).alias("_piece")
    )
    candidates_df = join_ngrams(
        df,
        text_col,
        text_ngrams_df.join(
            rarest_df.select("_piece").distinct(), "_piece", "left_semi"
        ),
    )
    return lookup(
        candidates_df,
        join_ngrams(terms_df, term_col, rarest_df),
        [*keys, "_piece"],
        "inner",
    ).drop("_piece")


def _distinct_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return drop_null_keys(df, columns).select(*columns).distinct()


def _char_ngrams(column: str, length: int) -> Column:
    return F.regexp_extract_all(column, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
