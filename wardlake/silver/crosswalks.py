"""Build provider, facility and payer master records by matching HL7 and CSV records on name."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.text import clean, first_clean, concat_nulls_as_empty, or_else
from wardlake.operators.frames import conform_columns, union_by_name
from wardlake.operators.lookup import lookup

# PV1 doctor roles, in fallback order.
_DOCTOR_ROLES = ("attending", "referring", "consulting", "admitting")


def build_provider_crosswalk(hl7_pv1: DataFrame, csv_providers: DataFrame) -> DataFrame:
    """Build a crosswalk with one row per provider name and organization."""

    def coalesce_doctor_field(field: str) -> Column:
        return first_clean(*(f"{role}_{field}" for role in _DOCTOR_ROLES))

    doctors = hl7_pv1.select(
        coalesce_doctor_field("id").alias("id"),
        F.upper(coalesce_doctor_field("last_name")).alias("last"),
        F.upper(coalesce_doctor_field("first_name")).alias("first"),
        clean("loc_facility").alias("organization_id"),
    )
    hl7_df = doctors.select(
        concat_nulls_as_empty("|", "last", "first", "organization_id").alias("key"),
        "id",
        F.concat_ws(", ", "last", "first").alias("provider_name"),
        "organization_id",
    )
    csv_df = csv_providers.select(
        clean("id").alias("id"),
        F.upper(clean("name")).alias("provider_name"),
        clean("organization").alias("organization_id"),
    ).withColumn("key", concat_nulls_as_empty("|", "provider_name", "organization_id"))
    return _merge_master_records("provider", "PROV", hl7_df, csv_df, key="key")


def build_facility_crosswalk(
    hl7_pv1: DataFrame, csv_organizations: DataFrame
) -> DataFrame:
    """Build a crosswalk with one row per facility name, taking city and state from the CSV extract."""
    hl7_df = hl7_pv1.select(
        clean("loc_facility").alias("id"),
        _upper_or_empty(clean("loc_description")).alias("facility_name"),
    )
    csv_df = csv_organizations.select(
        clean("id").alias("id"),
        _upper_or_empty(clean("name")).alias("facility_name"),
        *(_upper_or_empty(clean(name)).alias(name) for name in ("city", "state")),
    )
    return _merge_master_records("facility", "FAC", hl7_df, csv_df, key="facility_name")


def build_payer_crosswalk(hl7_in1: DataFrame, csv_payers: DataFrame) -> DataFrame:
    """Build a crosswalk with one row per payer name. HL7 records use the plan, falling back to the company."""
    hl7_df = hl7_in1.select(
        first_clean("plan_id_code", "company_id_code").alias("id"),
        _upper_or_empty(first_clean("plan_id_desc", "company_name")).alias(
            "payer_name"
        ),
    )
    csv_df = csv_payers.select(
        clean("id").alias("id"), _upper_or_empty(clean("name")).alias("payer_name")
    )
    return _merge_master_records("payer", "PAY", hl7_df, csv_df, key="payer_name")


def audit(crosswalks: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, blank-name and duplicate-name rows per crosswalk and ``source_priority``."""
    names = union_by_name(
        *(
            df.select(
                F.lit(entity).alias("crosswalk"),
                "source_priority",
                or_else(f"{entity}_name", "").alias("name"),
            )
            for entity, df in crosswalks.items()
        )
    )
    # Pre-aggregate so each name's window partition has at most one row per priority.
    name_counts = names.groupBy(*names.columns).agg(F.count("*").alias("uses"))
    name_totals = name_counts.withColumn(
        "all_uses", F.sum("uses").over(Window.partitionBy("crosswalk", "name"))
    )
    is_blank = F.col("name") == ""
    row_count = F.col("uses")
    return name_totals.groupBy("crosswalk", "source_priority").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(is_blank, row_count).otherwise(0)).alias("blank_names"),
        F.sum(
            F.when(~is_blank & (F.col("all_uses") > 1), row_count).otherwise(0)
        ).alias("shared_names"),
    )


def union_crosswalks(crosswalks: Mapping[str, DataFrame]) -> DataFrame:
    """Conform the crosswalks to a common schema and union them."""

    def conform_crosswalk(entity: str, df: DataFrame) -> DataFrame:
        id_columns = {
            "master_id": f"mpi_{entity}_id",
            "hl7_id": f"hl7_{entity}_id",
            "csv_id": f"csv_{entity}_id",
        }
        detail_columns = {
            name: name
            for name in ("organization_id", "city", "state", "source_priority")
        }
        conformed_df = conform_columns(
            df, {**id_columns, "name": f"{entity}_name", **detail_columns}
        )
        return conformed_df.select(F.lit(entity).alias("crosswalk"), "*")

    return union_by_name(
        *(conform_crosswalk(entity, df) for entity, df in crosswalks.items())
    )


def find_quality_issues(entries: DataFrame) -> DataFrame:
    """Return one row per ``union_crosswalks`` entry and ``finding``: blank name, no CSV match or duplicate name."""
    join_keys = ["crosswalk", "name"]
    name_counts = (
        entries.filter("name != ''")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("name_count"))
    )
    checks = {
        "blank_name": F.isnull("name_count"),
        "hl7_only": (F.col("source_priority") == "HL7") & F.isnull("csv_id"),
        "shared_name": F.col("name_count") > 1,
    }
    finding = F.explode(
        F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in checks.items()))
        )
    )
    detail_columns = entries.drop("crosswalk", "master_id").columns
    joined_df = lookup(entries, name_counts, join_keys)
    return joined_df.select(
        "crosswalk",
        "master_id",
        finding.alias("finding"),
        *detail_columns,
        "name_count",
    )


def _upper_or_empty(text: Column) -> Column:
    return or_else(F.upper(text), "")


def _merge_master_records(
    entity: str, id_prefix: str, hl7_df: DataFrame, csv_df: DataFrame, key: str
) -> DataFrame:
    """Merge HL7 and CSV records by ``key``, taking each column's maximum. HL7 rows without an ``id`` are dropped."""
    is_hl7, source_id = F.col("is_hl7"), F.col("id")
    # Encounters repeat a few names heavily. Hash-based deduplication avoids sorting the duplicates for ``max``.
    distinct_hl7_df = hl7_df.filter(source_id.isNotNull()).distinct()
    candidates = union_by_name(
        distinct_hl7_df.withColumn("is_hl7", F.lit(True)),
        csv_df.withColumn("is_hl7", F.lit(False)),
    )
    detail_columns = [name for name in csv_df.columns if name not in ("id", "key")]
    priority = (
        F.when(F.bool_and(is_hl7), "HL7")
        .when(F.bool_or(is_hl7), "CSV>HL7")
        .otherwise("CSV")
    )
    return candidates.groupBy(
        F.md5(F.concat(F.lit(f"{id_prefix}:"), F.md5(key))).alias(f"mpi_{entity}_id")
    ).agg(
        F.max(F.when(is_hl7, source_id)).alias(f"hl7_{entity}_id"),
        F.max(F.when(~is_hl7, source_id)).alias(f"csv_{entity}_id"),
        *(F.max(name).alias(name) for name in detail_columns),
        priority.alias("source_priority"),
    )
