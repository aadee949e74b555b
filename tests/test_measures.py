"""Tests for each measure's boundary conditions and the settings that control them, using hand-written rows."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import hl7_file, make_hl7_segment, values, make_encounter
from tests.expected import assert_same_rows
from wardlake.gold.allergy_mart import ALLERGEN_COLUMNS
from wardlake.gold.error_detection import RULE_COLUMNS
from wardlake.gold.followup import VISIT_KEY, find_first_contacts
from wardlake.gold.immunization import validate_coverage
from wardlake.operators.copies import expand_copies
from wardlake.plans import (
    allergies,
    followup,
    identity,
    immunization,
    med_errors,
    readmission,
)
from wardlake.queries.common import DEFAULT_SETTINGS
from wardlake.sources.inputs import InputError


def make_discharge_message(patient: str, discharge_ts: str) -> list[dict]:
    lines = (
        make_hl7_segment("MSH", {9: "M"}),
        make_hl7_segment("EVN", {1: "A03", 6: discharge_ts}),
        f"PID|1||{patient}",
    )
    return hl7_file(
        *lines,
        make_hl7_segment("PV1", {19: "V1", 45: discharge_ts}),
        filename=f"{patient}.hl7",
    )


def make_allergy(
    patient: str, description: str, start: str = "2024-01-10", **overrides: str
) -> dict:
    return {
        "patient": patient,
        "description": description,
        "start_raw": start,
        "code": description,
        **overrides,
    }


def test_readmission_must_be_after_discharge_and_within_window(run_over):
    next_admits = {
        "same second": "2024-01-01 12:00:00",
        "last": "2024-01-31 12:00:00",
        "late": "2024-01-31 12:00:01",
    }
    stays = [
        make_encounter(patient, "2023-12-30", "2024-01-01 12:00:00")
        for patient in [*next_admits, None]
    ]
    stays += [
        make_encounter(patient, admit, encounterclass="ed")
        for patient, admit in next_admits.items()
    ]
    stays += [
        make_encounter(None, "2024-01-02"),
        make_encounter("late", "2024-01-02", "2024-01-03", encounterclass="wellness"),
    ]

    def get_readmitted_patients(window_days: int) -> list:
        settings = replace(DEFAULT_SETTINGS, readmission_days=window_days)
        fact_df = readmission.readmission_fact(run_over(settings, encounters=stays))
        assert fact_df.count() == 4
        return values(
            fact_df.filter("inpatient_to_emergency_readmission_flag = 1"), "patient_id"
        )

    assert get_readmitted_patients(30) == ["last"]
    assert get_readmitted_patients(31) == ["last", "late"]


def test_followup_counts_hour_boundaries_and_matches_contacts_by_patient(run_over):
    run = run_over(
        hl7_lines=[
            row
            for patient in "ABC"
            for row in make_discharge_message(patient, "20240101105900")
        ],
        careplans=[
            {
                "patient": "A",
                "start_raw": "2024-01-01T12:01:00+01:00",
                "description": "call",
            }
        ],
        encounters=[
            make_encounter("B", "2024-01-08 10:59:59"),
            make_encounter("C", "2024-01-08 11:00:00"),
        ],
    )
    flags = values(
        followup.followup_flags(run),
        "mpi_id",
        "hours_to_contact",
        "followup_flag",
        "readmit_flag",
    )
    assert flags == [("A", 1, 1, 0), ("B", None, 0, 1), ("C", None, 0, 0)]
    assert values(
        followup.followup_kpi_monthly(run), "eligible_cnt", "followup_pct"
    ) == [(2, 50.0)]

    input_dfs = (
        followup.notification_counts(run),
        followup.post_discharge_contacts(run),
    )
    assert values(find_first_contacts(*input_dfs, keys=()), "hours_to_contact") == [
        1,
        1,
        1,
    ]
    assert values(
        find_first_contacts(*input_dfs, keys=VISIT_KEY), "hours_to_contact"
    ) == [None, None, None]


def test_adverse_event_rates_count_agents_not_events(run_over):
    same_day_allergies = [
        make_allergy("A", "Aspirin", "2024-01-10 08:00:00"),
        make_allergy("A", "aspirin", "2024-01-10 17:00:00"),
    ]
    run = run_over(
        allergies=[*same_day_allergies, make_allergy("B", "Aspirin (substance)")]
    )
    assert values(run.held(allergies.ade_events), "event_dt") == [
        datetime(2024, 1, 10),
        datetime(2024, 1, 10, 17),
    ]
    assert values(
        allergies.ade_rate_monthly(run), "members_obs", "ade_per_100_drug"
    ) == [(2, Decimal("50.00"))]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, (0, "UNKNOWN")),
        (
            {"whole_text_keywords": False, "csv_severity_column": "severity1"},
            (1, "MILD"),
        ),
    ],
)
def test_keyword_matching_and_csv_severity_are_configurable(
    run_over, changes, expected
):
    run = run_over(
        replace(DEFAULT_SETTINGS, **changes),
        allergies=[make_allergy("A", "aspirin 81 mg", severity1="mild")],
    )
    assert values(allergies.ade_events(run), "is_drug_event", "severity_bkt") == [
        expected
    ]


def test_allergy_fact_references_one_dimension_row_per_allergen(
    run_over, store, awkward_rows, awkward_expected
):
    allergies.publish_allergy_mart(run_over(**awkward_rows))
    fact_df = store.read("gold/fact_allergy_event")
    dim_df = store.read("gold/dim_allergen")
    sql = """SELECT mpi_id, code AS standard_code, event_dt, source_system, patient_source_id,
        code_system AS standard_system, standard_display, category, severity, reaction_text FROM silver_allergy"""
    assert_same_rows(fact_df.drop("allergen_sk"), awkward_expected.query(sql))
    assert_same_rows(
        dim_df.drop("is_active"),
        fact_df.select("allergen_sk", *ALLERGEN_COLUMNS).distinct(),
    )
    assert (
        len(set(values(dim_df, "allergen_sk")))
        == len(set(values(fact_df, *ALLERGEN_COLUMNS)))
        == dim_df.count()
    )


def test_med_error_is_counted_once_per_nearby_encounter(run_over):
    run = run_over(
        allergies=[make_allergy(patient, "aspirin") for patient in "AB"],
        medications=[
            {"patient": "A", "description": "ASPIRIN 81 MG", "start_raw": "2024-01-08"},
            {"patient": "A", "description": "aspirin 81 mg", "start_raw": "2023-01-08"},
            {"patient": "B", "description": "Aspirin", "start_raw": "2024-03-01"},
        ],
        encounters=[
            make_encounter("A", "2024-01-10"),
            make_encounter("A", "2024-01-10 00:00:01"),
            make_encounter("A", "1924-01-01", "2024-01-06"),
        ],
    )
    rates = values(med_errors.med_errors_per_1000_members(run))
    assert rates == [(date(2024, 1, 1), 2, 1, 2000.0), (date(2024, 3, 1), 1, None, 0.0)]
    assert values(med_errors.med_errors_nearest(run), "encounter_key") == [
        "A@2024-01-10",
        None,
    ]


def test_hl7_field_positions_and_contact_keys_are_configurable(run_over):
    inputs = {
        "hl7_lines": make_discharge_message("A", "20240101100000"),
        "careplans": [
            {"patient": "A", "encounter": "other", "start_raw": "2024-01-01 11:00:00"},
            {"patient": "A", "encounter": "V1", "start_raw": "2024-01-01 15:00:00"},
        ],
    }

    def get_first_contacts(**overrides) -> list:
        contacts_df = followup.followup_first_contacts(
            run_over(replace(DEFAULT_SETTINGS, **overrides), **inputs)
        )
        return values(contacts_df, "encounter_id", "hours_to_contact")

    assert get_first_contacts(contact_keys=VISIT_KEY) == [("V1", 5)]
    assert get_first_contacts(hl7_fields=["PV1.visit_number=45.1"]) == [
        ("20240101100000", 1)
    ]
    with pytest.raises(InputError, match="does not move"):
        get_first_contacts(hl7_fields=["PV1.no_such_column=3"])


def test_custom_contraindication_rules_are_applied_and_preserved(
    spark, run_over, store
):
    rules = [(f"R{i}", f"drug-{i}.", f"dx{i}") for i in range(5000)]
    store.replace(
        med_errors.contraindication_rules.path,
        spark.createDataFrame(rules, list(RULE_COLUMNS)),
    )
    prescriptions = [
        {"patient": "A", "description": text}
        for text in ("drug-4321.", "DRUG-4321.", "drug-1.")
    ]
    med_errors.publish_med_errors(
        run_over(
            medications=prescriptions, conditions=[{"patient": "A", "code": "DX4321"}]
        )
    )
    assert values(
        store.read("gold/med_errors_detected"), "error_rule_code", "copies"
    ) == [("R4321", 1)]
    assert store.read(med_errors.contraindication_rules.path).count() == len(rules)


def test_cumulative_coverage_includes_patients_from_earlier_months(run_over):
    doses = [
        ("A", "140", "2024-01-05"),
        ("B", "113", "2024-01-06"),
        ("A", "140", "2024-03-01"),
        ("C", "140", "never"),
    ]
    run = run_over(
        immunizations=[
            {"patient": patient, "code": code, "date_raw": day}
            for patient, code, day in doses
        ]
    )
    flu_df = run.held(immunization.immunization_coverage).filter(
        "clinical_group = 'flu'"
    )
    assert values(flu_df, "month", "coverage_pct_month", "coverage_pct_ever") == [
        (1, 0.5, 0.5),
        (3, 1, 0.5),
    ]
    with pytest.raises(
        PySparkException, match="more vaccinated patients than patients"
    ):
        validate_coverage(flu_df.withColumn("patients_in_month", F.lit(0))).collect()


def test_patient_merge_does_not_overwrite_values_with_blanks(run_over, store):
    first_run = run_over(
        patients=[{"id": "A", "first_name": "Ann", "city": "North"}, {"id": "B"}]
    )
    second_run = run_over(
        hl7_lines=hl7_file(
            "MSH", make_hl7_segment("PID", {3: " A ", 5: "Doe^ ", 11: "^^South"})
        )
    )
    identity.merge_patient_records(first_run)
    identity.merge_patient_records(second_run)
    merged_df = store.read("silver/silver_patient_merge")
    assert values(
        merged_df,
        "patient_id",
        "first_name",
        "last_name",
        "city",
        "created_at",
        "updated_at",
    ) == [
        ("A", "Ann", "Doe", "South", first_run.started_at, second_run.started_at),
        (
            "B",
            "Unknown",
            "Unknown",
            "Unknown",
            first_run.started_at,
            first_run.started_at,
        ),
    ]


def test_crosswalk_merge_retains_rows_missing_from_later_deliveries(run_over, store):
    def make_payer_lines(*lines: str) -> list[dict]:
        return [{"src_filename": "payers.csv", "raw_line": line} for line in lines]

    for delivery in (
        make_payer_lines("1,Acme", "2,Zenith"),
        make_payer_lines("3, ACME"),
        make_payer_lines("3, ACME"),
    ):
        identity.merge_crosswalk(run_over(csv_lines=delivery), "payer")
    stored_rows = values(
        store.read("silver/payer_crosswalk"),
        "payer_name",
        "csv_payer_id",
        "last_action",
    )
    assert stored_rows == [("ACME", "3", "updated"), ("ZENITH", "2", "kept")]
