"""Update stored measures incrementally, reading only the rows that a batch changes.

Each measure is written before its detail rows. A batch retried after a failure therefore finds either that the measure
is already updated, or that the previous detail rows are still available to subtract from it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.gold.error_rates import monthly_errors
from wardlake.gold.followup import (
    MEASURE_COUNTS,
    MEASURE_KEY,
    monthly_followup,
    with_followup_rate,
)
from wardlake.operators.frames import union_by_name
from wardlake.operators.lookup import semi_join
from wardlake.plans import followup, med_errors
from wardlake.plans.run import Run, Table
from wardlake.sources.inputs import InputError


def read_matching_rows(
    run: Run, table: Table, keys_df: DataFrame, schema_df: DataFrame | None = None
) -> DataFrame:
    """Return stored rows matching ``keys_df``, or an empty DataFrame with ``schema_df``'s schema if there is no table."""
    stored_df = run.store.find(table.path, near=keys_df)
    return schema_df.limit(0) if stored_df is None else semi_join(stored_df, keys_df)


def apply_count_deltas(
    run: Run,
    path: str,
    old_counts: DataFrame,
    new_counts: DataFrame,
    key_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return stored counts minus ``old_counts`` plus ``new_counts``, keeping groups whose first count is positive."""
    dfs_with_signs = [(run.store.find(path), 1), (old_counts, -1), (new_counts, 1)]
    signed_counts = (
        df.select(*key_cols, *((F.col(name) * sign).alias(name) for name in count_cols))
        for df, sign in dfs_with_signs
        if df is not None
    )
    return (
        union_by_name(*signed_counts)
        .groupBy(*key_cols)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(F.col(count_cols[0]) > 0)
    )


def check_contact_keys(run: Run) -> None:
    """Raise ``InputError`` if the contact join keys allow cross-patient matches, which incremental updates miss."""
    if "mpi_id" not in run.settings.contact_keys:
        raise InputError(
            "A stream can only match contacts to notifications of the same patient"
        )


def recompute_followup(run: Run, mpi_ids: DataFrame) -> None:
    """Recompute notification flags for ``mpi_ids``. The run's event tables must contain their full history."""
    check_contact_keys(run)
    detail_table = followup.followup_attribution
    measure_table = followup.followup_kpi_monthly
    updated_df = run.held(detail_table)
    old_and_new_counts = map(
        monthly_followup,
        (read_matching_rows(run, detail_table, mpi_ids, updated_df), updated_df),
    )
    totals = apply_count_deltas(
        run, measure_table.path, *old_and_new_counts, MEASURE_KEY, MEASURE_COUNTS
    )
    run.store.replace(measure_table.path, with_followup_rate(totals))
    run.store.append(detail_table.path, updated_df, clearing=mpi_ids)


def upsert_link_counts(run: Run, link_counts: DataFrame, error_ids: DataFrame) -> None:
    """Replace the stored rows for ``error_ids`` with ``link_counts`` and apply the delta to the monthly counts."""
    detail_table = med_errors.med_error_link_counts
    measure_table = med_errors.med_errors_monthly
    updated_df = run.scratch.hold(link_counts)
    old_and_new_counts = map(
        monthly_errors,
        (read_matching_rows(run, detail_table, error_ids, updated_df), updated_df),
    )
    totals = apply_count_deltas(
        run,
        measure_table.path,
        *old_and_new_counts,
        ["month_start"],
        ["med_error_events"]
    )
    run.provide(measure_table, run.store.replace(measure_table.path, totals))
    run.store.append(detail_table.path, updated_df, clearing=error_ids)
