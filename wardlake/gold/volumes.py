"""Utilization metrics: member counts, admission counts and length of stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.sketches import (
    estimate_distinct_count,
    build_distinct_sketch,
    merge_sketches,
)
from wardlake.functions.times import month_of

# Each volume metric is the distinct count of an ID column.
VOLUME_IDS = {"admissions": "encounter_id", "members": "patient_id"}

STAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def get_monthly_ids(encounters: DataFrame) -> DataFrame:
    """Return distinct ``month_start, volume, id`` rows for admitted encounters.

    A null ID keeps its month in the output but does not add to the counts.
    """
    admitted = encounters.filter(F.isnotnull("admit_ts")).select(
        month_of("admit_ts").alias("month_start"),
        *(F.col(column).alias(volume) for volume, column in VOLUME_IDS.items()),
    )
    return admitted.unpivot("month_start", list(VOLUME_IDS), "volume", "id").distinct()


def count_ids(monthly_ids: DataFrame) -> DataFrame:
    """Count ``admissions`` and ``members`` per month from the output of ``get_monthly_ids``."""
    return monthly_ids.groupBy("month_start").agg(
        *(
            F.count(F.when(F.col("volume") == volume, F.col("id"))).alias(volume)
            for volume in VOLUME_IDS
        )
    )


def compute_monthly_volumes(encounters: DataFrame) -> DataFrame:
    """Compute exact distinct counts of encounters and patients per admission month."""
    return count_ids(get_monthly_ids(encounters))


def estimate_volumes(encounters: DataFrame) -> DataFrame:
    """Estimate members and admissions per month and per year, using sketches to avoid shuffling every ID."""
    monthly_sketches = (
        encounters.filter(F.isnotnull("admit_ts"))
        .groupBy(month_of("admit_ts").alias("month"))
        .agg(
            F.count("*").alias("encounter_rows"),
            *(
                build_distinct_sketch(column).alias(volume)
                for volume, column in VOLUME_IDS.items()
            ),
        )
        .withColumn("year", F.trunc("month", "year"))
    )
    periods = monthly_sketches.unpivot(
        ["encounter_rows", *VOLUME_IDS], ["month", "year"], "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("encounter_rows").alias("encounter_rows"),
        *(
            estimate_distinct_count(merge_sketches(volume)).alias(volume)
            for volume in ("members", "admissions")
        ),
    )


def estimate_stay_length_quantiles(classified_encounters: DataFrame) -> DataFrame:
    """Estimate the ``STAY_QUANTILES`` of length of stay by encounter class and discharge year."""
    quantiles = F.percentile_approx(
        "los_days", list(STAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        classified_encounters.filter(F.col("los_days") >= 0)
        .groupBy("class_norm", F.year("discharge_ts").alias("discharge_year"))
        .agg(
            F.count("*").alias("stays"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(STAY_QUANTILES)
            ),
        )
    )
