"""Predict readmission risk from features available on the day of discharge."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.feeds.csv_lines import get_latest_by_id
from wardlake.functions.numbers import flag
from wardlake.functions.text import clean
from wardlake.functions.times import (
    SECONDS_PER_DAY,
    csv_wall_clock,
    wall_clock_literal,
    wall_seconds,
)
from wardlake.gold.readmission import GENDER_SPELLINGS, READMISSION_DAYS
from wardlake.models.logistic import fit_logistic
from wardlake.operators.intervals import sum_covering_weights
from wardlake.operators.lookup import lookup, drop_null_keys
from wardlake.silver.encounters import CLASS_ALIASES

CASE_KEY = ("patient_id", "discharge_date", "origin_class")

# Visit counts in these lookback windows before discharge are the strongest predictors of readmission.
_LOOKBACK_DAYS = {"recent_visits": 90, "yearly_visits": 365}


def build_cases(
    fact_df: DataFrame, encounter_classes_df: DataFrame, csv_patients_df: DataFrame
) -> DataFrame:
    """Build one row per distinct discharge of a known patient, with its ``readmitted`` label and features.

    Features only use encounters admitted at or before the discharge.
    """
    labels_df = (
        drop_null_keys(fact_df, CASE_KEY)
        .groupBy(*CASE_KEY)
        .agg(F.max("readmitted_in_30days_flag").alias("readmitted"))
    )
    stays_df = (
        encounter_classes_df.filter(
            F.isnull("admit_ts") | (F.col("admit_ts") <= F.col("discharge_ts"))
        )
        .withColumnsRenamed(
            {"discharge_ts": "discharge_date", "class_norm": "origin_class"}
        )
        .groupBy(*CASE_KEY)
        .agg(
            F.max("los_days").alias("los_days"),
            F.min("source_system").alias("source_system"),
        )
    )
    demographics_df = get_latest_by_id(
        csv_patients_df,
        "patient_id",
        csv_wall_clock("birthdate").alias("born"),
        F.upper(clean("gender")).alias("gender"),
    )
    # A visit counts towards discharges in the window that follows it. Duplicate visits count once.
    visits_df = encounter_classes_df.select(
        "patient_id", wall_seconds("admit_ts").alias("admitted")
    ).distinct()
    return sum_covering_weights(
        lookup(lookup(labels_df, stays_df, CASE_KEY), demographics_df, ["patient_id"]),
        visits_df.withColumn("days", F.explode(F.lit(list(_LOOKBACK_DAYS.values())))),
        ["patient_id"],
        at=wall_seconds("discharge_date"),
        start=F.col("admitted"),
        end=F.col("admitted") + F.col("days") * SECONDS_PER_DAY,
        weights={
            name: flag(F.col("days") == days) for name, days in _LOOKBACK_DAYS.items()
        },
    )


def score_cases(
    cases_df: DataFrame,
    since: datetime,
    as_of: datetime,
    window_days: int = READMISSION_DAYS,
) -> DataFrame:
    """Train on cases whose outcome was known at ``since``, and predict ``risk`` for discharges from then on.

    Only cases whose outcome is known at ``as_of`` are returned, so the result can also be used to evaluate the model.
    """
    discharge_date = F.col("discharge_date")
    window = timedelta(days=window_days)
    risk = fit_logistic(
        cases_df.filter(discharge_date < wall_clock_literal(since - window)),
        _feature_columns(),
        F.col("readmitted"),
    )
    holdout_df = cases_df.filter(
        (discharge_date >= wall_clock_literal(since))
        & (discharge_date < wall_clock_literal(as_of - window))
    )
    return holdout_df.select(*CASE_KEY, "readmitted", risk.alias("risk"))


def _feature_columns() -> list[Column]:
    """Return the model features: log2-scaled visit counts rounded to the nearest third, and binary flags."""
    log_recent_visits, log_yearly_visits = (
        F.round(F.log2(F.col(name) + 1) * 3) / 3 for name in _LOOKBACK_DAYS
    )
    age = F.year("discharge_date") - F.year("born")
    flags = [
        *(F.col("origin_class") == name for name in CLASS_ALIASES),
        *(F.col("source_system") == name for name in ("HL7", "CCDA")),
        F.col("los_days") >= 1,
        F.col("los_days") >= 7,
        age < 18,
        age >= 65,
        F.col("gender").isin(*GENDER_SPELLINGS["FEMALE"]),
    ]
    return [
        log_recent_visits,
        log_yearly_visits,
        log_yearly_visits * log_yearly_visits,
        *map(flag, flags),
    ]
