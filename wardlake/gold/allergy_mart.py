"""Allergy star schema: an allergen dimension and an event fact table that references it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLERGEN_COLUMNS = ("standard_system", "standard_code", "standard_display", "category")


def build_allergy_fact(allergies: DataFrame) -> DataFrame:
    """Build the fact table with one row per silver allergy and the surrogate key ``allergen_sk``.

    The key is a hash of the allergen columns, so it needs no join and is stable across runs. The columns are
    serialized to JSON first so that nulls in different columns hash differently.
    """
    renamed = allergies.withColumnsRenamed(
        {"code_system": "standard_system", "code": "standard_code"}
    )
    return renamed.select(
        "mpi_id",
        "standard_code",
        "event_dt",
        "source_system",
        "patient_source_id",
        F.xxhash64(F.to_json(F.struct(*ALLERGEN_COLUMNS))).alias("allergen_sk"),
        "standard_system",
        "standard_display",
        "category",
        "severity",
        "reaction_text",
    )


def build_allergen_dimension(fact: DataFrame) -> DataFrame:
    """Build the dimension with one active row per allergen in the fact table. Fails on a surrogate key collision."""
    allergens = fact.select("allergen_sk", *ALLERGEN_COLUMNS).distinct()
    by_key = allergens.groupBy("allergen_sk").agg(
        F.min(F.struct(*ALLERGEN_COLUMNS)).alias("allergen"),
        F.count("*").alias("owners"),
    )
    uniqueness_check = F.assert_true(
        F.col("owners") == 1, "Two allergens have the same allergen_sk"
    )
    return by_key.filter(uniqueness_check.isNull()).select(
        "allergen_sk", "allergen.*", F.lit(True).alias("is_active")
    )
