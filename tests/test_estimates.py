"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from wardlake.gold import volumes
from wardlake.queries import immunization, readmission


def close_to(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_member_and_admission_counts_are_within_tolerance(
    spark, sample_dir, sample_expected
):
    exact = sample_expected.query(
        """SELECT grain, date_trunc(grain, admit_ts)::DATE AS period, count(*) AS row_count,
            count(DISTINCT patient_id) AS members, count(DISTINCT encounter_id) AS admissions
        FROM silver_encounters, (VALUES ('month'), ('year')) grains(grain)
        WHERE admit_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    )
    assert sorted(
        map(tuple, readmission.approx_members_monthly(spark, sample_dir).collect())
    ) == [
        (
            row["grain"],
            row["period"],
            row["row_count"],
            close_to(row["members"]),
            close_to(row["admissions"]),
        )
        for row in exact.to_pylist()
    ]


def test_estimate_volumes_handles_high_cardinality_and_null_encounter_ids(spark):
    encounters_df = spark.range(600_000).select(
        F.floor(F.col("id") / 2).cast("string").alias("patient_id"),
        F.lit(None).cast("string").alias("encounter_id"),
        F.expr("make_timestamp_ntz(2024, 1 + id % 2, 1, 0, 0, 0)").alias("admit_ts"),
    )
    estimates = (
        volumes.estimate_volumes(encounters_df)
        .select("members", "admissions")
        .collect()
    )
    assert list(map(tuple, estimates)) == [(close_to(300_000), 0)] * 3


def test_approx_coverage_to_date_is_within_tolerance(
    spark, sample_dir, sample_expected
):
    exact = sample_expected.query(
        """WITH doses AS (SELECT *, date_trunc('month', imm_date)::DATE AS given_in FROM immunization_enriched)
        SELECT c.given_in, c.state, c.clinical_group, c.doses,
            count(DISTINCT patient_id) FILTER (d.clinical_group = c.clinical_group), count(DISTINCT patient_id)
        FROM (SELECT given_in, state, clinical_group, count(*) AS doses FROM doses GROUP BY ALL) c
        JOIN doses d ON d.state = c.state AND d.given_in <= c.given_in GROUP BY ALL ORDER BY ALL"""
    )
    estimates = sorted(
        immunization.approx_coverage_to_date(spark, sample_dir).collect()
    )
    for estimate, row in zip(estimates, exact.to_pylist(), strict=True):
        *exact_fields, vaccinated_count, patient_count = row.values()
        assert estimate[:-1] == (
            *exact_fields,
            close_to(vaccinated_count),
            close_to(patient_count),
        )
        assert estimate.coverage == min(
            1.0, estimate.vaccinated_to_date / estimate.patients_to_date
        )


def test_stay_length_quantiles_are_within_rank_error(
    spark, sample_dir, sample_expected
):
    exact = sample_expected.query(
        """SELECT class_norm, year(discharge_ts), list(los_days ORDER BY los_days)
        FROM encounter_classes WHERE los_days >= 0 GROUP BY 1, 2 ORDER BY 1, 2"""
    )
    estimates = sorted(readmission.stay_length_quantiles(spark, sample_dir).collect())
    for estimate, row in zip(estimates, exact.to_pylist(), strict=True):
        *group_keys, lengths = row.values()
        assert estimate[:3] == (*group_keys, len(lengths))
        for name, quantile in volumes.STAY_QUANTILES.items():
            assert estimate[name] in lengths
            assert (
                bisect_left(lengths, estimate[name])
                <= (quantile + 0.005) * len(lengths) + 1
            )
            assert (
                bisect_right(lengths, estimate[name])
                >= (quantile - 0.005) * len(lengths) - 1
            )
