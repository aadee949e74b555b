"""Column expressions for flags, ratios and parsing numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import ColumnOrName, trim

# An optional sign, one or more digits, and an optional decimal point followed by one or more digits.
STRICT_DECIMAL_PATTERN = r"\A[+-]?\d++(?:\.\d++)?\z"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0. Never returns null."""
    return F.when(condition, 1).otherwise(0)


def plain_number(text: ColumnOrName) -> Column:
    """Return the trimmed text if it is an optionally signed decimal with no separators or exponent, else null."""
    return F.regexp_substr(trim(text), F.lit(r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)\z"))


def parse_strict_decimal(text: str, precision: int, scale: int) -> Column:
    """Parse a string of any length matching ``STRICT_DECIMAL_PATTERN`` as a decimal, rounding half up.

    Returns null if the string does not match or the value overflows the decimal type.
    """
    truncated = F.regexp_substr(text, F.lit(rf"[^.]++(?:\.\d{{1,{scale + 1}}})?"))
    return F.when(F.col(text).rlike(STRICT_DECIMAL_PATTERN), truncated).try_cast(
        f"decimal({precision},{scale})"
    )


def safe_ratio(numerator: Column, denominator: Column, per: int = 1) -> Column:
    """Return ``per * numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator * float(per), denominator)


def rounded_ratio(numerator: Column, denominator: Column, decimal_type: str) -> Column:
    """Return the ratio of two counts rounded half up to ``decimal_type``, or null if the denominator is 0."""
    return F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    ).cast(decimal_type)
