"""Immunization coverage and its dimensions. ``doses`` is always the silver immunization table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.numbers import rounded_ratio
from wardlake.functions.sketches import (
    estimate_distinct_count,
    build_distinct_sketch,
    merge_sketches,
)
from wardlake.functions.text import lookup_value, or_else
from wardlake.functions.times import month_of
from wardlake.operators.lookup import lookup

# The clinical group and standard name of each CVX vaccine code.
VACCINES = {
    "140": ("flu", "Influenza seasonal injectable preservative free"),
    "33": ("ppv", "Pneumococcal polysaccharide vaccine, 23-valent"),
    "133": ("pcv13", "Pneumococcal conjugate PCV 13"),
    "208": ("covid19", "COVID-19 mRNA (30 mcg/0.3mL)"),
    "113": ("td", "Td (adult) 5 Lf tetanus toxoid PF adsorbed"),
    "115": ("tdap", "Tdap"),
    "49": ("hib", "Hib (PRP-OMP)"),
    "62": ("hpv", "HPV quadrivalent"),
    "52": ("hepA_adult", "Hep A adult"),
    "83": ("hepA_ped", "Hep A ped/adol 2 dose"),
    "43": ("hepB_adult", "Hep B adult"),
    "08": ("hepB_ped", "Hep B adolescent/pediatric"),
    "03": ("mmr", "MMR"),
    "21": ("varicella", "Varicella"),
    "10": ("ipv", "IPV"),
    "20": ("dtap", "DTaP"),
    "119": ("rotavirus", "Rotavirus monovalent"),
    "114": ("meningococcal", "Meningococcal MCV4P"),
    "121": ("zoster", "Zoster vaccine live"),
}

# Columns that define a population slice for measuring coverage.
SLICE_COLUMNS = ("gender", "city", "state", "organization_id", "provider_id")

# Monthly coverage is unreliable for slices with this many patients or fewer.
SMALL_DENOMINATOR_THRESHOLD = 3


def build_vaccine_dimension(doses: DataFrame) -> DataFrame:
    """Return one row per ``code`` in use. Unmapped codes use the group ``other`` and their minimum ``description``."""
    vaccine_info = lookup_value(
        "code", {code: list(entry) for code, entry in VACCINES.items()}
    )
    codes = doses.groupBy("code").agg(F.min("description").alias("description"))
    return codes.select(
        "code",
        or_else(vaccine_info[0], "other").alias("clinical_group"),
        F.coalesce(vaccine_info[1], "description").alias("vaccine_name"),
    )


def build_date_dimension(doses: DataFrame) -> DataFrame:
    """Return one row per calendar day from the first dose to the last."""
    date_range = doses.agg(
        F.min("imm_date").alias("first"), F.max("imm_date").alias("last")
    )
    day = F.col("calendar_date")
    return date_range.select(
        F.explode(F.sequence("first", "last")).alias("calendar_date")
    ).select(
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.monthname(day).alias("month_name"),
        F.dayofmonth(day).alias("day"),
        F.dayname(day).alias("day_name"),
    )


def build_location_dimension(doses: DataFrame) -> DataFrame:
    """Return each distinct city and state in ``doses`` with a hashed surrogate key."""
    locations = doses.select("city", "state").distinct()
    return locations.select(
        F.md5(F.concat_ws("|", "city", "state")).alias("location_key"), "city", "state"
    )


def enrich_doses(doses: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Drop undated doses and add the clinical group and vaccine name from ``build_vaccine_dimension``."""
    projected = doses.select(
        "patient_id", "patient_name", *SLICE_COLUMNS, "encounter_id", "imm_date", "code"
    )
    return lookup(projected.filter(F.isnotnull("imm_date")), vaccines, ["code"])


def coverage(enriched_doses: DataFrame) -> DataFrame:
    """Compute monthly and cumulative coverage for each month, clinical group and slice with a dose.

    Coverage is the share of the slice's patients who received a vaccine in the group. Cumulative distinct counts
    are running sums of first occurrences, so all four counts take a single pass with no joins. Windows run only
    over aggregated rows, at most one per month and group, regardless of how many doses a patient or slice has.
    """
    month_col = "month_start"
    group_col = "clinical_group"
    per_patient = enriched_doses.groupBy(
        *SLICE_COLUMNS, "patient_id", group_col, month_of("imm_date").alias(month_col)
    ).agg(F.count("*").alias("doses"))

    patient_window = Window.partitionBy("patient_id", *SLICE_COLUMNS).orderBy(
        month_col, group_col
    )
    patient_group_window = Window.partitionBy(
        "patient_id", *SLICE_COLUMNS, group_col
    ).orderBy(month_col)
    prev_month = F.lag(month_col).over(patient_window)
    first_seen_flags = {
        "new": prev_month.isNull(),
        "new_in_month": ~prev_month.eqNullSafe(F.col(month_col)),
        "new_in_group": F.row_number().over(patient_group_window) == 1,
    }
    monthly_counts = (
        per_patient.withColumns(first_seen_flags)
        .groupBy(*SLICE_COLUMNS, month_col, group_col)
        .agg(
            F.sum("doses").alias("events_count"),
            F.count("*").alias("vaccinated"),
            *(F.count_if(name).alias(name) for name in first_seen_flags),
        )
    )

    # Sorting is fastest with the highest-cardinality column first.
    slice_window = Window.partitionBy(*reversed(SLICE_COLUMNS)).orderBy(month_col)
    slice_group_window = Window.partitionBy(
        *reversed(SLICE_COLUMNS), group_col
    ).orderBy(month_col)
    vaccinated = F.col("vaccinated")
    patients = F.sum("new_in_month").over(
        slice_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    cumulative_vaccinated = F.sum("new_in_group").over(slice_group_window)
    cumulative_patients = F.sum("new").over(slice_window)
    return monthly_counts.select(
        F.year(month_col).alias("year"),
        F.month(month_col).alias("month"),
        group_col,
        *SLICE_COLUMNS,
        "events_count",
        vaccinated.alias("patients_vaccinated_in_month"),
        patients.alias("patients_in_month"),
        rounded_ratio(vaccinated, patients, "decimal(7,6)").alias("coverage_pct_month"),
        cumulative_vaccinated.alias("patients_vaccinated_ever_to_date"),
        cumulative_patients.alias("patients_ever_to_date"),
        rounded_ratio(cumulative_vaccinated, cumulative_patients, "decimal(7,6)").alias(
            "coverage_pct_ever"
        ),
    )


def estimate_coverage_by_state(enriched_doses: DataFrame) -> DataFrame:
    """Estimate cumulative coverage per state and clinical group.

    Slice counts are not additive because a patient may be in several slices. Distinct-count sketches are
    mergeable, and each state needs only one per month and group.
    """
    monthly_sketches = enriched_doses.groupBy(
        month_of("imm_date").alias("month_start"), "state", "clinical_group"
    ).agg(
        F.count("*").alias("doses"),
        build_distinct_sketch("patient_id").alias("patients"),
    )

    def estimate_cumulative_patients(*partition_cols: str) -> Column:
        return estimate_distinct_count(
            merge_sketches("patients").over(
                Window.partitionBy(*partition_cols).orderBy("month_start")
            )
        )

    estimates = monthly_sketches.withColumns(
        {
            "vaccinated_to_date": estimate_cumulative_patients(
                "state", "clinical_group"
            ),
            "patients_to_date": estimate_cumulative_patients("state"),
        }
    )
    coverage_ratio = F.least(
        F.col("vaccinated_to_date") / F.col("patients_to_date"), F.lit(1.0)
    )
    return estimates.withColumn("coverage", coverage_ratio).drop("patients")


def summarize_coverage_checks(coverage_df: DataFrame) -> DataFrame:
    """Return a one-row summary counting full and partial coverage, impossible ratios and small denominators."""
    return coverage_df.agg(
        F.count("*").alias("rows_total"),
        F.count_if(F.col("coverage_pct_month") < 1).alias("rows_lt_1"),
        F.count_if(F.col("coverage_pct_month") == 1).alias("rows_eq_1"),
        F.count_if(_numerator_exceeds_denominator()).alias("rows_impossible"),
        F.count_if(_has_small_denominator()).alias("rows_small_denominator"),
    )


def find_coverage_issues(coverage_df: DataFrame) -> DataFrame:
    """Return rows with an impossible ratio or a small denominator, with the reason in ``finding``."""
    finding = F.when(_numerator_exceeds_denominator(), "impossible").when(
        _has_small_denominator(), "small_denominator"
    )
    return coverage_df.withColumn("finding", finding).filter(F.isnotnull("finding"))


def validate_coverage(coverage_df: DataFrame) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that fails if a numerator exceeds its denominator."""
    assertion = F.assert_true(
        ~_numerator_exceeds_denominator(),
        "Immunization coverage has more vaccinated patients than patients",
    )
    return coverage_df.filter(assertion.isNull())


def _numerator_exceeds_denominator() -> Column:
    exceeds_in_month = F.col("patients_vaccinated_in_month") > F.col(
        "patients_in_month"
    )
    return exceeds_in_month | (
        F.col("patients_vaccinated_ever_to_date") > F.col("patients_ever_to_date")
    )


def _has_small_denominator() -> Column:
    return F.col("patients_in_month").between(1, SMALL_DENOMINATOR_THRESHOLD)
