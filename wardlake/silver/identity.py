"""Patient identity resolution using the manually maintained master patient index (MPI) and source feed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.feeds.csv_lines import get_latest_by_id
from wardlake.feeds.hl7_messages import extract_record_ids
from wardlake.functions.text import clean, clean_columns
from wardlake.functions.times import csv_wall_clock
from wardlake.operators.frames import union_by_name, unnest
from wardlake.operators.graph import connected_components
from wardlake.operators.lookup import lookup, drop_null_keys
from wardlake.silver.patients import UNKNOWN
from wardlake.sources.scratch import Scratch

SOURCE_ID_COLUMNS = ("source_system", "patient_id")

_INDEX_COLUMNS = {
    "HL7": "hl7_patient_id",
    "CSV": "csv_patient_id",
    "CCDA": "ccda_patient_id",
}


def master_ids(patient_xref: DataFrame) -> DataFrame:
    """Map each ``source_system`` and ``patient_id`` in the index to its minimum ``mpi_id``.

    The ``master_ids`` column counts the index rows that reference the id. C-CDA documents often carry a patient's
    CSV id, so a C-CDA id that is missing from its own column falls back to the CSV column.
    """

    def build_mapping(feed: str, column: str) -> Column:
        is_own_column = F.lit(column == _INDEX_COLUMNS[feed])
        return F.struct(
            F.lit(feed).alias("source_system"),
            clean(column).alias("patient_id"),
            is_own_column.alias("own"),
        )

    mappings = [
        build_mapping(feed, column) for feed, column in _INDEX_COLUMNS.items()
    ] + [build_mapping("CCDA", "csv_patient_id")]
    own_column_count = F.count_if("own")
    return (
        patient_xref.select("mpi_id", F.inline(F.array(*mappings)))
        .groupBy("patient_id", "source_system")
        .agg(
            F.coalesce(
                F.min(F.when(F.col("own"), F.col("mpi_id"))), F.min("mpi_id")
            ).alias("mpi_id"),
            F.when(own_column_count > 0, own_column_count)
            .otherwise(F.count("*"))
            .alias("master_ids"),
        )
    )


def with_master_id(rows: DataFrame, mpi_lookup: DataFrame) -> DataFrame:
    """Add ``mpi_id`` from the ``master_ids`` lookup table. It is null for patients missing from the index."""
    return lookup(
        rows, mpi_lookup.select(*SOURCE_ID_COLUMNS, "mpi_id"), SOURCE_ID_COLUMNS
    )


def replace_with_master_id(rows: DataFrame, mpi_lookup: DataFrame) -> DataFrame:
    """Replace ``patient_id`` with a leading ``mpi_id`` column, falling back to the source id when unmatched."""
    other_columns = [name for name in rows.columns if name != "patient_id"]
    return with_master_id(rows, mpi_lookup).select(
        F.coalesce("mpi_id", "patient_id").alias("mpi_id"), *other_columns
    )


def resolve_encounter_ids(encounters: DataFrame, mpi_lookup: DataFrame) -> DataFrame:
    """Return each patient id in ``encounters`` with its master id, index match count and encounter row count."""
    encounter_counts = (
        drop_null_keys(encounters, SOURCE_ID_COLUMNS)
        .groupBy(*SOURCE_ID_COLUMNS)
        .agg(F.count("*").alias("encounter_rows"))
    )
    return lookup(encounter_counts, mpi_lookup, SOURCE_ID_COLUMNS).select(
        *SOURCE_ID_COLUMNS,
        F.coalesce("mpi_id", "patient_id").alias("mpi_id"),
        F.zeroifnull("master_ids").alias("master_ids"),
        "encounter_rows",
    )


def build_patient_dimension(
    patient_xref: DataFrame, csv_patients: DataFrame
) -> DataFrame:
    """Return each master id with its source ids and the demographics from its latest CSV record."""
    latest_demographics = get_latest_by_id(
        csv_patients,
        "csv_patient_id",
        *clean_columns("first_name", "last_name"),
        csv_wall_clock("birthdate").cast("date").alias("dob"),
        clean("gender").alias("sex"),
        *clean_columns("city", "state"),
    )
    xref_ids = patient_xref.select(
        "mpi_id", *clean_columns("hl7_patient_id", "csv_patient_id")
    )
    return lookup(xref_ids, latest_demographics, ["csv_patient_id"])


def match_on_demographics(patients: DataFrame) -> DataFrame:
    """Assign the same ``mpi_id`` to source ids that match exactly on name, birth date and sex.

    An id's ``match_key`` is the most frequent key among its complete records, and ``confidence_score`` is the
    percentage of those records with that key. Ids without a complete record remain unmatched.
    """
    birth_date = F.col("birth_date").cast("date")
    is_complete = birth_date.isNotNull() & ~F.lit(UNKNOWN).isin(
        *map(F.col, ("first_name", "last_name", "gender"))
    )
    match_key = F.upper(
        F.concat_ws("|", "first_name", "last_name", birth_date.cast("string"), "gender")
    )
    key_counts = (
        patients.filter(F.col("patient_id") != UNKNOWN)
        .select(*SOURCE_ID_COLUMNS, F.when(is_complete, match_key).alias("match_key"))
        .groupBy(*SOURCE_ID_COLUMNS, "match_key")
        .agg(F.count("match_key").alias("votes"))
    )
    most_frequent_keys = key_counts.groupBy(*SOURCE_ID_COLUMNS).agg(
        F.min_by("match_key", F.struct(-F.col("votes"), "match_key")).alias(
            "match_key"
        ),
        F.zeroifnull(F.try_divide(F.max("votes") * 100, F.sum("votes"))).alias(
            "confidence_score"
        ),
    )
    match_method = F.when(F.isnull("match_key"), "UNMATCHED").otherwise("DEMOGRAPHIC")
    identity_key = F.coalesce("match_key", F.concat_ws("|", *SOURCE_ID_COLUMNS))
    return most_frequent_keys.select(
        *SOURCE_ID_COLUMNS,
        "match_key",
        F.md5(F.concat_ws(":", match_method, identity_key)).alias("mpi_id"),
        match_method.alias("match_method"),
        F.col("confidence_score").cast("decimal(5,2)"),
    )


def count_linked_ids(matches: DataFrame) -> DataFrame:
    """Add ``linked_ids``, the number of source ids per master id, to the output of ``match_on_demographics``."""
    id_counts = matches.groupBy("mpi_id").agg(F.count("*").alias("linked_ids"))
    return lookup(matches, id_counts, ["mpi_id"]).select(
        *SOURCE_ID_COLUMNS,
        "match_key",
        "mpi_id",
        "linked_ids",
        "match_method",
        "confidence_score",
    )


def build_identity_links(
    hl7_lines: DataFrame,
    ccda_documents: DataFrame,
    csv_patients: DataFrame,
    patient_xref: DataFrame,
) -> DataFrame:
    """Link each ``patient_id`` to the minimum id (``linked_id``) of every PID, document or index row containing it.

    This gives the same connected components as linking every pair. An id that appears alone links to itself.
    """
    id_groups = union_by_name(
        extract_record_ids(hl7_lines),
        ccda_documents.select(F.col("patient_ids_all.extension").alias("ids")),
        csv_patients.select(F.array("id").alias("ids")),
        patient_xref.select(F.array(*_INDEX_COLUMNS.values()).alias("ids")),
    ).select(F.array_compact(F.transform("ids", clean)).alias("ids"))
    links = unnest(
        id_groups.withColumn("linked_id", F.array_min("ids")), "ids", "patient_id"
    )
    return links.select("patient_id", "linked_id").distinct()


def find_identity_clusters(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each id with the minimum id and the size of its connected component."""
    components = connected_components(links, "patient_id", "linked_id", scratch).toDF(
        "patient_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup(components, cluster_sizes, ["cluster_id"])
