"""Tests with hand-computed expected results, independent of the SQL definitions. All people are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import document, hl7_file, make_hl7_segment, values, make_encounter
from wardlake.plans import (
    allergies,
    ccda_feed,
    hl7_feed,
    identity,
    med_errors,
    records,
    scorecard,
    screening,
)


def allergy(patient: str, agent: str, start: str) -> dict:
    return {"patient": patient, "description": agent, "code": agent, "start_raw": start}


def test_insurance_fields(run_over):
    line = (
        "IN1|1|PL^Gold|CO^Acme Group|Acme^Inc|1 Main^Suite 2^Town^ST^123|Lee^Kim|555~556|G8| Staff ||||||PPO^Preferred"
        "|Doe^Ann^B|SELF|19700102010000+0100|9 Elm^^Village|Y|CO|||20240230"
    )
    in1_df = hl7_feed.get_segment_table(
        run_over(hl7_lines=hl7_file("MSH", line)), "IN1"
    )
    assert values(
        in1_df.select(F.unix_seconds("insured_dob_tz"), "notice_admission_dt_tz")
    ) == [(86_400, None)]
    string_cols = [name for name in in1_df.columns[7:-1] if not name.endswith("_tz")]
    assert values(in1_df, *string_cols) == [
        (
            "1",
            "PL",
            "Gold",
            "CO",
            "Acme Group",
            "Acme^Inc",
            "1 Main",
            "Suite 2",
            "Town",
            "ST",
            "123",
            "Lee^Kim",
        )
        + (
            "555~556",
            " Staff ",
            "PPO",
            "Preferred",
            "Doe",
            "Ann",
            "B",
            "SELF",
            "19700102010000+0100",
        )
        + ("9 Elm", "", "Village", "", "", "Y", "CO", "20240230")
    ]


def test_plan_of_treatment(run_over):
    def make_planned_activity(tag: str, name: str) -> str:
        return f'<{tag}><code code="{name[0]}" displayName="{name}"/><effectiveTime value="20240301"/></{tag}>'

    components = f"<component>{make_planned_activity('observation', 'Weigh')}</component><component/>"
    table = "<tr><td>Date</td><td>Goal</td><td>Instructions</td></tr>"
    table += "<tr><td>2024-04-01</td><td>Walk</td><td>Daily</td></tr>"
    sibling_activities = make_planned_activity(
        "observation", "Lost"
    ) + make_planned_activity("procedure", "Scan")
    sections = (
        f"<title>PLAN OF TREATMENT</title><entry>{sibling_activities}</entry>",
        f'<code code=" 18776-5 "/><entry><organizer>{components}</organizer></entry>',
        f'<templateId/><templateId root="2.16.840.1.113883.10.20.22.2.10"/><text><table>{table}</table></text>',
        f"<title>Treatment</title><entry>{make_planned_activity('act', 'Elsewhere')}</entry>",
    )
    plans = ccda_feed.get_domain_table(
        run_over(ccda_docs=[{"file_name": "a", "doc": document(*sections)}]),
        "plan_of_treatment",
    )
    assert values(plans, "description", "code", "start_iso") == [
        ("Scan", "S", datetime(2024, 3, 1)),
        ("Walk; Daily", "", datetime(2024, 4, 1)),
        ("Weigh", "W", datetime(2024, 3, 1)),
    ]


def test_patient_crosswalk(run_over):
    base_patient = {
        "first_name": "Ann",
        "last_name": "Doe",
        "birthdate": "1980-02-29",
        "gender": "F",
    }
    patients = [{**base_patient, "id": "1"}] * 2 + [
        {**base_patient, "id": "1", "first_name": "Aan"}
    ]
    patients += [
        {**base_patient, "id": "2", "last_name": "Doé"},
        {**base_patient, "id": "3", "gender": " "},
    ]
    lines = hl7_file(
        "MSH", make_hl7_segment("PID", {3: "H", 5: " doe^ANN ", 7: "19800229", 8: "f"})
    )
    crosswalk = identity.patient_crosswalk(run_over(patients=patients, hl7_lines=lines))
    assert values(
        crosswalk, "patient_id", "match_key", "linked_ids", "match_method"
    ) == [
        ("1", "ANN|DOE|1980-02-29|F", 2, "DEMOGRAPHIC"),
        ("2", "ANN|DOÉ|1980-02-29|F", 1, "DEMOGRAPHIC"),
        ("3", None, 1, "UNMATCHED"),
        ("H", "ANN|DOE|1980-02-29|F", 2, "DEMOGRAPHIC"),
    ]


def test_crosswalk_audit_and_findings(run_over, store):
    lines_by_entity = {
        "providers": ["p1,north,Kim Lee", "p2,south,kim lee", "p3,north,"],
        "payers": ["y1,Acme"],
    }
    csv_lines = [
        {"src_filename": f"{name}.csv", "raw_line": line}
        for name, lines in lines_by_entity.items()
        for line in lines
    ]
    hl7_lines = hl7_file("MSH", "IN1|1|A^acme", "IN1|2|Z^Zenith")
    identity.merge_crosswalks(run_over(csv_lines=csv_lines, hl7_lines=hl7_lines))
    assert values(store.read("silver/crosswalk_audit")) == [
        ("payer", "CSV>HL7", 1, 0, 0),
        ("payer", "HL7", 1, 0, 0),
        ("provider", "CSV", 3, 1, 2),
    ]
    assert values(
        store.read("silver/crosswalk_findings"),
        "finding",
        "hl7_id",
        "csv_id",
        "name_count",
    ) == [
        ("blank_name", None, "p3", None),
        ("hl7_only", "Z", None, 1),
        ("shared_name", None, "p1", 2),
        ("shared_name", None, "p2", 2),
    ]


def test_adverse_event_summary(run_over):
    allergy_rows = [
        ("A", "aspirin", "2024-11-05"),
        ("A", "aspirin", "2024-12-02"),
        ("A", "codeine", "2024-12-22"),
    ]
    allergy_rows += [("B", "peanut", "2024-12-01"), ("C", "peanut", "2024-12-31")]
    patient_history = (
        "MPI-CSV-A",
        date(2024, 11, 5),
        date(2024, 12, 22),
        3,
        0,
        0,
        0,
        2,
        10,
    )
    december_metrics = (date(2024, 12, 1), 2, 3, 3, Decimal("66.67"), Decimal("100.00"))
    summary = allergies.ade_summary(
        run_over(allergies=[allergy(*row) for row in allergy_rows])
    )
    assert values(summary) == [
        (*patient_history, *december_metrics, "ASPIRIN", 2),
        (*patient_history, *december_metrics, "CODEINE", 1),
    ]


@pytest.fixture
def two_months(run_over):
    """Return a run covering January and February.

    Patient A is readmitted in January and has a medication error close to both encounters.
    Patient B's order is cancelled in February.
    """
    discharge = (
        make_hl7_segment("EVN", {1: "A03", 6: "20240120"}),
        "PID|1||B",
        make_hl7_segment("PV1", {19: "V"}),
    )
    order = (
        make_hl7_segment("ORC", {2: "O", 12: "doctor"}),
        make_hl7_segment("OBR", {2: "O", 7: "20240203", 25: "X"}),
    )
    doses = [("A", "140"), ("A", "113"), ("B", "113"), ("C", "113"), ("D", "113")]
    return run_over(
        encounters=[
            make_encounter("A", "2024-01-02", "2024-01-04"),
            make_encounter("A", "2024-01-06", "2024-01-08"),
        ],
        allergies=[
            allergy("A", "aspirin", "2024-01-01"),
            allergy("B", "peanut", "2024-01-01"),
        ],
        medications=[
            {"patient": "A", "description": "Aspirin", "start_raw": "2024-01-05"}
        ],
        hl7_lines=hl7_file(make_hl7_segment("MSH", {9: "M"}), *discharge, *order),
        careplans=[{"patient": "B", "start_raw": "2024-01-21"}],
        immunizations=[
            {"patient": patient, "code": code, "date_raw": "2024-02-10"}
            for patient, code in doses
        ],
    )


def test_medication_error_checks(two_months):
    monthly_counts = [(date(2024, 2, 1), 1), (date(2024, 1, 1), 2)]
    expected = (
        2,
        2,
        datetime(2024, 1, 5),
        datetime(2024, 2, 3),
        3,
        1,
        2,
        3,
        3,
        2,
        monthly_counts,
    )
    assert values(med_errors.med_error_checks(two_months)) == [expected]


def test_scorecard(two_months):
    assert values(scorecard.kpi_scorecard_monthly(two_months)) == [
        (date(2024, 1, 1), 2, 50.0, 100.0, Decimal("50.00"), 2000.0, None, None),
        (date(2024, 2, 1), None, None, None, None, 0.0, 4, 0.25),
    ]


def test_overlapping_or_adjacent_encounters_merge_transitively(run_over):
    intervals = {
        "long": ("2024-01-01", "2024-06-01"),
        "inside": ("2024-01-02", "2024-01-03"),
        "touching": ("2024-06-01", "2024-06-02"),
        "a second later": ("2024-06-02 00:00:01", "2020-01-01"),
        "undated": ("never", "2024-01-01"),
    }
    encounters = [
        make_encounter("A", *interval, id=name) for name, interval in intervals.items()
    ] + [make_encounter(None, "2024-01-01")]
    visits = records.silver_visits(run_over(encounters=[*encounters, encounters[0]]))
    duration_days = (F.unix_seconds("end_ts") - F.unix_seconds("start_ts")) / 86_400
    assert values(
        visits.select(
            "encounter_ids", "csv_reports", "hl7_reports", duration_days.alias("days")
        )
    ) == [
        (["a second later"], 1, 0, 0),
        (["inside", "long", "touching"], 4, 0, 153),
    ]


def test_observations_parse_only_plain_in_range_decimals_as_numeric(run_over):
    raw_values = [
        "5",
        " 5 ",
        "5.0",
        "<0.5",
        "5.",
        "-0.0000005" + "0" * 60,
        "999999999999.9999995",
        "1e3",
    ]
    lines = [
        {"src_filename": "observations.csv", "raw_line": f"2024-01-01,P,,,c,,{value}"}
        for value in raw_values
    ]
    actual = values(
        records.silver_observations(run_over(csv_lines=lines)),
        "value",
        "value_numeric",
        "report_count",
    )
    assert {
        value[:10]: (value_numeric, report_count)
        for value, value_numeric, report_count in actual
    } == {
        "5": (5, 2),
        "5.0": (5, 1),
        "-0.0000005": (Decimal("-0.000001"), 1),
        **dict.fromkeys(["<0.5", "5.", "9999999999", "1e3"], (None, 1)),
    }


def test_validation_quarantines_each_failure_type(run_over, store):
    valid_dose = {"patient": "A", "date_raw": "2024-01-01", "base_cost": "1.50"}
    overrides_by_flag = {
        "duplicate": {"patient": " A "},
        "missing_id": {"patient": " "},
        "unknown_encounter": {"encounter": "V"},
        "unknown_patient": {"patient": "B"},
        "unreadable_number": {"base_cost": "1,50"},
        "unreadable_time": {"date_raw": "2024-02-30"},
    }
    doses = [valid_dose | override for override in overrides_by_flag.values()] + [
        valid_dose | {"src_row_number": 99}
    ] * 2
    screening.screen_extracts(run_over(patients=[{"id": "A"}], immunizations=doses))
    assert values(
        store.read("silver/accepted_immunizations"), "src_row_number", "base_cost"
    ) == [(99, "1.50")]
    quarantine = (
        store.read("silver/extract_quarantine").orderBy("src_row_number").collect()
    )
    assert [
        [flag for flag in overrides_by_flag if row[flag]] for row in quarantine
    ] == [[flag] for flag in overrides_by_flag]
    report = store.read("silver/extract_quality_report").filter(
        "entity = 'immunizations'"
    )
    assert values(report, "flag", "records", "failures") == [
        (flag, 7, 1) for flag in overrides_by_flag
    ]
