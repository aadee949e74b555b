"""Readmission measures: discharges followed by another admission within a time window.

``classified_encounters`` is always the output of ``silver.encounters.classify_encounters``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import flag, safe_ratio
from wardlake.functions.text import label_by_spelling, or_else
from wardlake.functions.times import SECONDS_PER_DAY, month_of, wall_seconds
from wardlake.operators.graph import resolve_chains
from wardlake.operators.lookup import lookup, drop_null_keys
from wardlake.operators.timeline import attach_next
from wardlake.silver.encounters import CLASS_ALIASES, UNKNOWN_CLASS
from wardlake.sources.scratch import Scratch

READMISSION_DAYS = 30

# The standard encounter classes as they appear in column names.
CLASSES = tuple(name.lower() for name in CLASS_ALIASES)

RATE_KEY = ("discharge_month", "origin_class", "gender_norm")
RATE_COUNTS = ("discharges", "readmitted", *(f"to_{name}" for name in CLASSES))

# Normalized gender values and their spellings in the source feeds.
GENDER_SPELLINGS = {
    "MALE": ("M", "MALE"),
    "FEMALE": ("F", "FEMALE"),
    "OTHER": ("O", "OTHER", "NON-BINARY", "NB"),
    "UNKNOWN": ("U", "UNKNOWN", "UNSPECIFIED"),
}


def get_discharges(classified_encounters: DataFrame, *extra_cols: str) -> DataFrame:
    """Return discharged encounters of a known class, with the fact table's base columns followed by ``extra_cols``."""
    discharges = _filter_known_classes(classified_encounters).filter(
        F.isnotnull("discharge_ts")
    )
    return discharges.select(
        "encounter_id",
        "patient_id",
        F.col("discharge_ts").alias("discharge_date"),
        F.col("class_norm").alias("origin_class"),
        *extra_cols,
    )


def readmission_fact(
    classified_encounters: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return one row per discharge of a known class, with the patient's next admissions within ``days``.

    An admission qualifies if it is after the discharge and has a known class. The output has the earliest
    admission time overall and per class, plus a flag for each destination class and origin-destination pair.
    """
    next_admit_cols = {name: f"next_admit_ts_to_{name}" for name in CLASSES}
    with_next_admits = attach_next(
        F.isnotnull("discharge_ts"),
        _filter_known_classes(classified_encounters),
        ["patient_id"],
        probe_time=wall_seconds("discharge_ts") + 1,
        event_time=wall_seconds("admit_ts"),
        values={
            next_admit_cols[name]: F.when(
                _is_class("class_norm", name), F.col("admit_ts")
            )
            for name in CLASSES
        },
        count_keys=True,
    )
    discharges = get_discharges(with_next_admits, *next_admit_cols.values())
    in_window = discharges.withColumns(
        {
            ts_col: F.when(
                _is_within_days(days, "discharge_date", ts_col), F.col(ts_col)
            )
            for ts_col in next_admit_cols.values()
        }
    ).withColumn("next_admit_ts_any", F.least(*next_admit_cols.values()))

    discharged_from = {name: _is_class("origin_class", name) for name in CLASSES}
    readmitted_to = {
        name: F.isnotnull(ts_col) for name, ts_col in next_admit_cols.items()
    }
    return in_window.select(
        *discharges.drop(*next_admit_cols.values()).columns,
        flag(F.isnotnull("next_admit_ts_any")).alias("readmitted_in_30days_flag"),
        *(
            flag(readmitted_to[name]).alias(f"readmit_30d_to_{name}")
            for name in CLASSES
        ),
        *(
            flag(discharged_from[origin] & readmitted_to[name]).alias(
                f"{origin}_to_{name}_readmission_flag"
            )
            for origin in CLASSES
            for name in CLASSES
        ),
        "next_admit_ts_any",
        *next_admit_cols.values(),
    )


def build_patient_dimension(patients: DataFrame, discharges: DataFrame) -> DataFrame:
    """Return the merged patients that appear in ``discharges``, with normalized gender and birth date parts."""
    birth_date = F.col("birth_date").cast("date")
    year = F.year(birth_date)
    month = F.month(birth_date)
    day = F.dayofmonth(birth_date)
    return patients.join(
        discharges.select("patient_id").distinct(), "patient_id"
    ).select(
        "patient_id",
        F.concat_ws(" ", "first_name", "last_name").alias("patient_name"),
        "gender",
        "city",
        "state",
        birth_date.alias("date_of_birth"),
        _normalize_gender().alias("gender_norm"),
        year.alias("dob_year"),
        month.alias("dob_month"),
        day.alias("dob_day"),
        (year * 10_000 + month * 100 + day).alias("dob_date_key"),
    )


def monthly_rates(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute readmission counts and rates by discharge month, origin class and the merged patient's gender."""
    genders = patients.select("patient_id", _normalize_gender().alias("gender_norm"))
    counts = (
        lookup(fact, genders, ["patient_id"])
        .groupBy(
            month_of("discharge_date").alias("discharge_month"),
            "origin_class",
            or_else("gender_norm", "UNKNOWN").alias("gender_norm"),
        )
        .agg(
            F.count("*").alias("discharges"),
            F.sum("readmitted_in_30days_flag").alias("readmitted"),
            *(F.sum(f"readmit_30d_to_{name}").alias(f"to_{name}") for name in CLASSES),
        )
    )
    return with_readmission_rate(counts)


def with_readmission_rate(counts: DataFrame) -> DataFrame:
    """Add ``readmission_pct``, computed from the ``RATE_COUNTS`` columns."""
    return counts.withColumn(
        "readmission_pct", safe_ratio(F.col("readmitted"), F.col("discharges"), per=100)
    )


def deduplicate_stays(classified_encounters: DataFrame) -> DataFrame:
    """Return completed stays of a known class, deduplicated across feeds."""
    completed = _filter_known_classes(classified_encounters).filter(
        "admit_ts <= discharge_ts"
    )
    return (
        drop_null_keys(completed, ["patient_id"])
        .select("patient_id", "admit_ts", "discharge_ts")
        .distinct()
    )


def build_readmission_chains(
    stays: DataFrame, scratch: Scratch, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return the consecutive readmission count and final discharge time for each stay from ``deduplicate_stays``."""
    stay = F.struct("admit_ts", "discharge_ts", "patient_id")
    with_next_stay = attach_next(
        stays,
        stays,
        ["patient_id"],
        probe_time=wall_seconds("discharge_ts") + 1,
        event_time=wall_seconds("admit_ts"),
        values={"next_stay": stay},
    )
    successor = F.when(
        _is_within_days(days, "discharge_ts", "next_stay.admit_ts"), F.col("next_stay")
    )
    edges = with_next_stay.select(stay.alias("stay"), successor.alias("successor"))
    return resolve_chains(edges, "stay", "successor", scratch).select(
        "stay.patient_id",
        "stay.admit_ts",
        "stay.discharge_ts",
        F.col("steps").alias("readmissions"),
        F.col("last.discharge_ts").alias("chain_end_ts"),
    )


def _filter_known_classes(classified_encounters: DataFrame) -> DataFrame:
    return classified_encounters.filter(F.col("class_norm") != UNKNOWN_CLASS)


def _is_class(column: str, class_name: str) -> Column:
    return F.col(column) == class_name.upper()


def _is_within_days(days: int, discharge_col: str, admit_col: str) -> Column:
    return (
        wall_seconds(admit_col) - wall_seconds(discharge_col) <= days * SECONDS_PER_DAY
    )


def _normalize_gender() -> Column:
    return F.coalesce(label_by_spelling("gender", GENDER_SPELLINGS), F.upper("gender"))
