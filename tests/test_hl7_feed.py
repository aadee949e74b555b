"""Tests for assigning HL7 lines to messages and patients and building segment tables."""

from datetime import UTC, date, datetime

import pytest

from tests.builders import hl7_file, make_input_df, make_hl7_segment, values
from tests.expected import assert_same_rows
from wardlake.feeds import hl7_messages
from wardlake.feeds.hl7_segments import LAYOUTS, build_segment_table
from wardlake.plans import hl7_feed
from wardlake.sources.inputs import read_input

# Synthetic messages: one admission and one lab result.
TWO_MESSAGES = hl7_file(
    "NTE|0||Before any message",
    make_hl7_segment("MSH", {9: "M1"}),
    "PID|1||999^^^STATE^SS~P1^^^NORTH^MR^F1||Doe^Sam^Q||19800229|F",
    make_hl7_segment(
        "PV1",
        {2: "I", 3: "ICU^-12", 10: "MED^general MEDICINE", 45: "20240105103000-0500"},
    ),
    "AL1|1|DA^Drug allergy|7980^Penicillin^RXNORM|SV^Severe|Rash~Hives|20240102",
    make_hl7_segment("MSH", {9: "M2"}),
    "ORC|NW|O1|||||||20240106080000",
    "PID|1||P2^^^NORTH^MR",
    "PID|2||P3^^^NORTH^MR",
    "OBR|1|O1",
    "OBX|1|NM|2345-7||182|||H||||||20240106083000",
    "OBR|2",
    "OBX|1|NM|2345-7||90",
)


def test_load_populates_segment_tables(run_over, store):
    hl7_feed.load_hl7(run_over(hl7_lines=TWO_MESSAGES))

    visit = store.read("bronze/hl7_pv1").toArrow().to_pylist()[0]
    assert (visit["patient_id"], visit["loc_room_numeric"], visit["visit_number"]) == (
        "P1",
        12,
        "",
    )
    assert visit["hospital_service_desc"] == "General Medicine"
    assert visit["discharge_dt_tz"] == datetime(2024, 1, 5, 15, 30, tzinfo=UTC)
    assert values(store.read("bronze/hl7_al1"), "reaction_list", "id_dt_date") == [
        ("Hives, Rash", date(2024, 1, 2))
    ]
    assert values(store.read("bronze/hl7_pid"), "patient_id") == ["P1", "P2", "P2"]
    assert values(store.read("bronze/hl7_orc"), "message_id", "patient_id") == [
        ("M2", "P2")
    ]
    assert values(store.read("bronze/hl7_nte"), "message_id", "patient_id") == [
        (None, None)
    ]
    assert store.read("bronze/hl7_gt1").isEmpty()


def test_materialized_segment_table_scans_only_its_segment_type(run_over):
    run = run_over(hl7_lines=TWO_MESSAGES)
    hl7_feed.materialize_segments(run, ["PID", "PV1", "OBR", "OBX"])
    obx_df = hl7_feed.get_segment_table(run, "OBX")
    obx_df.collect()
    scan = obx_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2


# Synthetic malformed input: null and empty lines, and a segment type that is unsafe as a directory name.
MALFORMED_LINES = hl7_file(
    None, "", "NULL", "PV1", "../=|x", "MSH", "PID", "PV1|1", filename="damaged.hl7"
)


@pytest.mark.parametrize(
    "lines",
    [[], [*TWO_MESSAGES, *TWO_MESSAGES, *MALFORMED_LINES]],
    ids=["empty", "odd"],
)
def test_segment_tables_match_with_and_without_materialization(run_over, lines):
    segment_types = ["PV1", "AL1", "NTE", "GT1"]
    materialized_run = run_over(hl7_lines=lines)
    baseline_run = run_over(hl7_lines=lines)
    hl7_feed.materialize_segments(materialized_run, segment_types)
    for segment_type in segment_types:
        assert values(
            hl7_feed.get_segment_table(materialized_run, segment_type)
        ) == values(hl7_feed.get_segment_table(baseline_run, segment_type))


def test_obx_result_is_linked_to_nearest_preceding_obr(run_over):
    orders_df = hl7_feed.hl7_order_results(run_over(hl7_lines=TWO_MESSAGES))
    assert values(
        orders_df, "placer_order_number", "result_count", "turnaround_seconds"
    ) == [("O1", 1, 1800)]


@pytest.mark.parametrize(
    ("data_set", "block_size", "named_files"),
    [("awkward", 7, 2), ("sample", 100, 1000)],
)
def test_message_assignment_is_independent_of_block_size(
    request, spark, monkeypatch, data_set, block_size, named_files
):
    monkeypatch.setattr(hl7_messages, "_MAX_NAMED_FILES", named_files)
    lines_df = read_input(
        spark, request.getfixturevalue(f"{data_set}_dir"), "hl7_lines"
    )
    for segment_types in (None, ["AL1", "ORC"]):
        blockwise_df = hl7_messages.assign_lines_to_messages(
            lines_df, segment_types, block_size
        )
        assert_same_rows(
            blockwise_df, hl7_messages.assign_lines_to_messages(lines_df, segment_types)
        )


def test_custom_layout_overrides_field_position(spark):
    assigned_df = hl7_messages.assign_lines_to_messages(
        make_input_df(
            spark, "hl7_lines", hl7_file(make_hl7_segment("GT1", {12: "a", 14: "b"}))
        )
    )
    assert values(build_segment_table(assigned_df, "GT1"), "guarantor_ssn") == ["a"]
    assert values(
        build_segment_table(
            assigned_df, "GT1", {**LAYOUTS["GT1"], "guarantor_ssn": 14}
        ),
        "guarantor_ssn",
    ) == ["b"]
