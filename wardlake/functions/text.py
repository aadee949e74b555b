"""Column expressions for cleaning and matching strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.reuse import reused

ColumnOrName = Column | str

# Whitespace characters used as padding in the source feeds.
WHITE_SPACE = " \t\r\n"


@reused
def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


@reused
def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.trim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return F.when(text != "", text)


@reused
def clean(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return null_if_empty(trim(text))


def clean_columns(*names: str, **aliases: str) -> list[Column]:
    """Build a select list of cleaned columns. ``clean_columns("city", zip="postal_code")`` aliases the second."""
    source_by_alias = {name: name for name in names} | aliases
    return [_clean_as(source, alias) for alias, source in source_by_alias.items()]


@reused
def _clean_as(source: str, alias: str) -> Column:
    return clean(source).alias(alias)


@reused
def first_clean(*columns: ColumnOrName) -> Column:
    """Return the first non-blank value, trimmed."""
    return F.coalesce(*map(clean, columns))


@reused
def first_non_empty(*columns: ColumnOrName) -> Column:
    """Return the first value that is neither null nor ``''``, without trimming."""
    return F.coalesce(*map(null_if_empty, columns))


@reused
def or_else(text: ColumnOrName, default: str) -> Column:
    """Replace null with ``default``."""
    return F.coalesce(text, F.lit(default))


def concat_non_null(separator: str, *columns: ColumnOrName) -> Column:
    """Concatenate the non-null values with ``separator``, returning null if the result is empty."""
    return null_if_empty(F.concat_ws(separator, *columns))


def concat_nulls_as_empty(separator: str, *columns: ColumnOrName) -> Column:
    """Concatenate all values with ``separator``, treating nulls as ``''`` to preserve positions."""
    return F.concat_ws(separator, *(or_else(text, "") for text in columns))


def lookup_value(text: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up the text in a small constant mapping, returning null if the key is not found."""
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(lookup_map, as_column(text))


def matches(text: ColumnOrName, pattern: str, whole: bool = True) -> Column:
    """Return whether the regex matches the entire text (or any substring if ``whole=False``), ignoring case."""
    return as_column(text).rlike(
        rf"(?i)\A(?:{pattern})\z" if whole else f"(?i){pattern}"
    )


def label_by_pattern(
    text: ColumnOrName, patterns: Mapping[str, str], whole: bool = True
) -> Column:
    """Return the first label whose pattern matches the text, or null if none matches."""
    return F.coalesce(
        *(
            F.when(matches(text, pattern, whole), label)
            for label, pattern in patterns.items()
        )
    )


def label_by_spelling(
    text: ColumnOrName, spellings: Mapping[str, Iterable[str]]
) -> Column:
    """Return the first label whose spelling variants include the uppercased text, or null if none does."""
    upper_text = F.upper(text)
    return F.coalesce(
        *(
            F.when(upper_text.isin(*variants), label)
            for label, variants in spellings.items()
        )
    )
