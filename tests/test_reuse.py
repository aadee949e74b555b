"""Tests that tables reuse a run's materialized intermediate results without changing their output."""

import pytest

from tests.builders import values, make_encounter
from wardlake.plans import allergies, followup, readmission, scorecard, warehouse
from wardlake.silver import identity as silver_identity

# Synthetic encounters covering duplicates, null encounter and patient IDs, and missing or unparseable timestamps.
STAYS = [
    *[make_encounter("A", "2024-01-01", "2024-01-02")] * 2,
    make_encounter("A", "2024-01-03", "2024-01-04", id=None),
    make_encounter("A", "2024-01-05"),
    make_encounter("A", "soon", "2024-03-01"),
    make_encounter(None, "2024-01-01", "2024-01-02"),
    make_encounter(None, "2024-01-03", "2024-01-04"),
]


@pytest.fixture
def index_reads(monkeypatch) -> list:
    """Return a list that records each call that derives master IDs from the patient index."""
    calls = []
    original_master_ids = silver_identity.master_ids
    monkeypatch.setattr(
        silver_identity,
        "master_ids",
        lambda index: calls.append(index) or original_master_ids(index),
    )
    return calls


@pytest.mark.parametrize(("stays", "pair_count"), [(STAYS, 5), ([], 0)])
def test_readmit_pairs_reuse_materialized_readmitted_discharges(
    run_over, stays, pair_count
):
    run = run_over(encounters=stays)
    baseline_pairs = values(followup.readmit_pairs(run))
    readmitted_df = run.held(followup.readmitted_discharges)
    pairs_df = followup.readmit_pairs(run)
    assert values(pairs_df) == baseline_pairs
    assert sum(values(pairs_df, "copies")) == pair_count
    assert set(readmitted_df.inputFiles()) <= set(pairs_df.inputFiles())


def test_drug_marts_read_only_materialized_drug_events(run_over):
    run = run_over(
        allergies=[
            {"patient": "A", "description": "aspirin", "start_raw": "2024-01-01"}
        ]
    )
    run.hold(allergies.ade_events, allergies.ade_drug_events)
    for mart in (
        allergies.ade_patient_history,
        allergies.ade_top_agents,
        allergies.ade_patient_top_agents,
    ):
        assert set(mart(run).inputFiles()) == set(
            allergies.ade_drug_events(run).inputFiles()
        )


def test_refresh_derives_master_ids_once_and_counts_rows_in_one_shuffle(
    run_over, index_reads, capsys
):
    run = run_over(encounters=STAYS)
    report_df = warehouse.refresh_warehouse(
        run.spark, run.origin, run.store.folder.uri, run.settings
    )
    row_counts = dict(values(report_df, "table_name", "row_count"))
    assert row_counts == {
        table.name: run.store.read(table.path).count()
        for table in warehouse.REPORTED_TABLES
    }
    assert (row_counts["silver_encounters"], row_counts["silver_allergy"]) == (
        len(STAYS),
        0,
    )
    assert len(index_reads) == 1
    warehouse.refresh_report(run).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_scorecard_derives_master_ids_once_and_pairs_visits_in_one_scan(
    run_over, index_reads, capsys
):
    run = run_over(encounters=STAYS)
    assert values(
        scorecard.kpi_scorecard_monthly(run), "discharges", "readmission_pct"
    ) == [(1, 0.0), (5, 60.0)]
    assert len(index_reads) == 1
    for table in (readmission.readmission_fact, followup.readmitted_discharges):
        table(run).explain()
        assert capsys.readouterr().out.count("FileScan") == 1
