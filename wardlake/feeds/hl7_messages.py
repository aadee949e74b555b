"""Assign each HL7 line to its message and to that message's patient.

A line belongs to the nearest MSH at or before it in its file. Lines are grouped by file and message ID, so a
message resent within a file is treated as a single message. The message's first PID identifies its patient.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions import hl7
from wardlake.functions.reuse import reused
from wardlake.functions.text import ColumnOrName
from wardlake.operators.lookup import lookup
from wardlake.operators.running import LINES_PER_BLOCK, forward_fill

# Patient record identifier types: medical record, patient internal and resource identifier.
RECORD_ID_TYPES = ("MR", "PI", "RI")

# PID-3 component number for each patient column.
PATIENT_COMPONENTS = {
    "patient_id": 1,
    "patient_id_type": 5,
    "patient_id_auth": 4,
    "patient_id_facility": 6,
}

LINE_KEY = ("filename", "file_row_number")
MESSAGE_KEY = ("filename", "message_id")

# MSH-1 is the field separator itself, so MSH-10 is at index 9 of the split line.
_MESSAGE_ID_INDEX = 9
_PATIENT_ID_LIST_INDEX = 3

# If the number of long files exceeds this limit, all files are treated as long.
_MAX_NAMED_FILES = 1000


def find_long_files(lines: DataFrame, block_size: int = LINES_PER_BLOCK) -> list[str]:
    """Return the names of files with more than ``block_size`` lines.

    At most ``_MAX_NAMED_FILES + 1`` names are collected, enough to detect that the limit is exceeded.
    """
    long_files = (
        lines.filter(F.col("file_row_number") > block_size)
        .select("filename")
        .distinct()
    )
    return [row.filename for row in long_files.take(_MAX_NAMED_FILES + 1)]


def assign_lines_to_messages(
    lines: DataFrame,
    segment_types: Collection[str] | None = None,
    block_size: int = LINES_PER_BLOCK,
    names: list[str] | None = None,
) -> DataFrame:
    """Add ``segment_type``, ``message_id``, the four patient columns and ``patient_id_list`` to each line.

    With ``segment_types``, only matching lines are returned, and the text of other lines is never shuffled.

    Most files contain a few messages and need only one shuffle. Files with more than ``block_size`` lines,
    such as a site's historical backfill, are split into blocks and processed in parallel. If the result of
    ``find_long_files`` is already available, pass it as ``names`` to avoid rescanning the line numbers.
    """
    tagged = _tag_header_lines(lines, segment_types)
    names = find_long_files(lines, block_size) if names is None else names
    if not names:
        assigned = _assign_short_file_messages(tagged)
    elif len(names) > _MAX_NAMED_FILES:
        assigned = _assign_long_file_messages(tagged, block_size)
    else:
        is_long = F.col("filename").isin(names)
        assigned = _assign_short_file_messages(tagged.filter(~is_long)).unionByName(
            _assign_long_file_messages(tagged.filter(is_long), block_size)
        )
    if segment_types is not None:
        assigned = assigned.filter(F.col("segment_type").isin(*segment_types))
    return assigned.select(
        *LINE_KEY, "segment_type", "message_id", "patient.*", "line", "load_ts"
    )


@reused
def best_patient_id(id_list: str) -> Column:
    """Return the patient struct for the top-ranked PID-3 repetition, with the full field as ``patient_id_list``.

    Record identifiers rank first. Ties are broken by assigning authority (descending), then by earliest repetition.
    """

    def build_ranking_struct(repeat: Column, index: Column) -> Column:
        fields = {
            name: hl7.get_component(repeat, number)
            for name, number in PATIENT_COMPONENTS.items()
        }
        fields["patient_id_list"] = F.col(id_list)
        patient = F.struct(*(field.alias(name) for name, field in fields.items()))
        is_record_id = fields["patient_id_type"].isin(*RECORD_ID_TYPES)
        return F.struct(
            is_record_id, fields["patient_id_auth"], -index, patient.alias("patient")
        )

    return F.array_max(F.transform(_parse_identifiers(id_list), build_ranking_struct))[
        "patient"
    ]


def extract_record_ids(lines: DataFrame) -> DataFrame:
    """Return one row per PID line with an ``ids`` array of all raw record identifiers in PID-3."""
    identifiers = _parse_identifiers(
        hl7.field(hl7.fields("line"), _PATIENT_ID_LIST_INDEX)
    )
    type_position = PATIENT_COMPONENTS["patient_id_type"]
    id_position = PATIENT_COMPONENTS["patient_id"]
    record_ids = F.filter(
        identifiers,
        lambda repeat: hl7.get_component(repeat, type_position).isin(*RECORD_ID_TYPES),
    )
    id_values = F.transform(
        record_ids, lambda repeat: hl7.get_component(repeat, id_position)
    )
    return lines.filter(F.col("line").startswith("PID|")).select(id_values.alias("ids"))


def _parse_identifiers(id_list: ColumnOrName) -> Column:
    return F.transform(hl7.split_repeats(id_list), hl7.components)


def _tag_header_lines(
    lines: DataFrame, segment_types: Collection[str] | None
) -> DataFrame:
    """Populate ``message_id`` on MSH lines and ``patient`` on PID lines."""
    segments = lines.withColumn("segment_type", hl7.segment_type("line"))
    segment_type = F.col("segment_type")
    line = F.col("line")
    fields = hl7.fields("line")
    if segment_types is not None:
        segments = segments.filter(segment_type.isin("MSH", "PID", *segment_types))
        line = F.when(segment_type.isin(*segment_types), line)
    tagged = segments.select(
        *LINE_KEY,
        segment_type,
        line.alias("line"),
        "load_ts",
        F.when(segment_type == "MSH", hl7.field(fields, _MESSAGE_ID_INDEX)).alias(
            "message_id"
        ),
        F.when(segment_type == "PID", hl7.field(fields, _PATIENT_ID_LIST_INDEX)).alias(
            "id_list"
        ),
    )
    return tagged.withColumn("patient", best_patient_id("id_list")).drop("id_list")


def _assign_short_file_messages(tagged: DataFrame) -> DataFrame:
    fill_window = (
        Window.partitionBy("filename")
        .orderBy("file_row_number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    message_window = (
        Window.partitionBy(*MESSAGE_KEY)
        .orderBy("file_row_number")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_message_id = tagged.withColumn(
        "message_id", F.last("message_id", ignorenulls=True).over(fill_window)
    )
    first_patient = F.first("patient", ignorenulls=True).over(message_window)
    return with_message_id.withColumn(
        "patient", F.when(F.isnotnull("message_id"), first_patient)
    )


def _assign_long_file_messages(tagged: DataFrame, block_size: int) -> DataFrame:
    with_message_id = forward_fill(
        tagged, ["filename"], F.col("file_row_number"), "message_id", block_size
    )
    patients = (
        with_message_id.filter(F.col("segment_type") == "PID")
        .groupBy(*MESSAGE_KEY)
        .agg(F.min_by("patient", "file_row_number").alias("patient"))
    )
    return lookup(with_message_id.drop("patient"), patients, MESSAGE_KEY)
