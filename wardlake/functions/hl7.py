"""HL7 v2 line parsing: fields are delimited by ``|``, repetitions by ``~`` and components by ``^``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.reuse import reused
from wardlake.functions.text import ColumnOrName, as_column, or_else


def null_if_missing(line: ColumnOrName) -> Column:
    """Return the line, or null if it is empty or the literal string ``NULL``."""
    line = as_column(line)
    return F.when(~line.isin("", "NULL"), line)


@reused
def segment_type(line: ColumnOrName) -> Column:
    """Return the text before the first ``|``, or the whole line if it has none. A missing line returns null."""
    return F.substring_index(null_if_missing(line), "|", 1)


@reused
def fields(line: ColumnOrName) -> Column:
    """Split a line into an array of fields. Index 0 is the segment type."""
    return F.split(line, r"\|")


@reused
def field(field_array: ColumnOrName, position: int) -> Column:
    """Return the field at ``position`` in a ``fields`` array, or ``''`` if it is missing."""
    return or_else(F.get(field_array, position), "")


def split_repeats(value: ColumnOrName) -> Column:
    """Split a field into its repetitions."""
    return F.split(value, "~")


def components(value: ColumnOrName) -> Column:
    """Split a field or a single repetition into its components."""
    return F.split(value, r"\^")


def get_component(component_array: ColumnOrName, position: int) -> Column:
    """Return the component at the 1-based ``position`` in a ``components`` array, or ``''`` if it is missing."""
    return or_else(F.get(component_array, position - 1), "")
