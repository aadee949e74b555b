"""Monthly scorecard combining all five measures."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import safe_ratio
from wardlake.functions.times import month_of
from wardlake.operators.frames import align_by_keys, union_by_name

# The month, numerator, denominator and rate expressions for each measure table.
_MEASURE_SOURCE_COLUMNS = {
    "readmission_rates_monthly": (
        "discharge_month",
        "readmitted",
        "discharges",
        "readmission_pct",
    ),
    "followup_kpi_monthly": (
        "kpi_month",
        "followup_cnt",
        "eligible_cnt",
        "followup_pct",
    ),
    "ade_rate_monthly": (
        "period_month",
        "ade_events_drug",
        "members_obs",
        "ade_per_100_drug",
    ),
    "med_errors_per_1000_members": (
        "month_start",
        "med_error_events",
        "members",
        "med_errors_per_1000",
    ),
    "immunization_coverage": (
        "make_date(year, month, 1)",
        "patients_vaccinated_in_month",
        "patients_in_month",
        "coverage_pct_month",
    ),
}
_MEASURE_COLUMNS = ("month_start", "numerator", "denominator", "rate")
_DIMENSIONS = """origin_class gender_norm clinical_group gender city state organization_id provider_id facility_id
    payer_id""".split()
_CUMULATIVE_COLUMNS = ("patients_vaccinated_ever_to_date", "patients_ever_to_date")


def build_monthly_scorecard(
    readmission_fact: DataFrame,
    followup_monthly: DataFrame,
    ade_rates: DataFrame,
    error_rates: DataFrame,
    enriched_doses: DataFrame,
) -> DataFrame:
    """Return one row per month present in any measure. Ratios are computed from summed counts, never averaged."""
    month_col = "month_start"
    readmissions = readmission_fact.groupBy(
        month_of("discharge_date").alias(month_col)
    ).agg(
        F.count("*").alias("discharges"),
        safe_ratio(F.sum("readmitted_in_30days_flag"), F.count("*"), per=100).alias(
            "readmission_pct"
        ),
    )
    followups = followup_monthly.groupBy(F.col("kpi_month").alias(month_col)).agg(
        safe_ratio(F.sum("followup_cnt"), F.sum("eligible_cnt"), per=100).alias(
            "followup_pct"
        )
    )
    immunizations = (
        enriched_doses.groupBy(month_of("imm_date").alias(month_col), "patient_id")
        .agg(F.bool_or(F.col("clinical_group") == "flu").alias("had_flu_dose"))
        .groupBy(month_col)
        .agg(
            F.count("*").alias("patients_immunized"),
            safe_ratio(F.count_if("had_flu_dose"), F.count("*")).alias("flu_coverage"),
        )
    )
    measures = [
        readmissions,
        followups,
        ade_rates.select(F.col("period_month").alias(month_col), "ade_per_100_drug"),
        error_rates.select(month_col, "med_errors_per_1000"),
        immunizations,
    ]
    return align_by_keys(measures, [month_col]).filter(F.isnotnull(month_col))


def union_measures(measures: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five measure tables, keyed by name, into a long-format table of numerators, denominators and rates."""
    combined = union_by_name(
        *(
            measures[name].withColumns(
                {
                    "measure": F.lit(name),
                    **dict(zip(_MEASURE_COLUMNS, map(F.expr, exprs))),
                }
            )
            for name, exprs in _MEASURE_SOURCE_COLUMNS.items()
        )
    )
    return combined.select(
        "measure",
        _MEASURE_COLUMNS[0],
        *_DIMENSIONS,
        *_MEASURE_COLUMNS[1:],
        *_CUMULATIVE_COLUMNS
    )
