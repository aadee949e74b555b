"""A single streaming job that consumes all three feeds and maintains the silver tables and all five measures.

Each batch is parsed once, then silver is recomputed for the affected patients and orders only. Additive measures are
updated by applying deltas. Distinct-count measures are recomputed for the affected months or slices.

A large batch, such as an initial load or a backfill, affects nearly every patient. Reading and upserting their rows
would move more data than the tables contain, so the tables are rebuilt from the stored, parsed feeds instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.times import month_of
from wardlake.gold import adverse_events, error_rates
from wardlake.gold.immunization import (
    SLICE_COLUMNS,
    coverage,
    enrich_doses,
    validate_coverage,
    build_vaccine_dimension,
)
from wardlake.gold.readmission import (
    RATE_COUNTS,
    RATE_KEY,
    monthly_rates,
    with_readmission_rate,
)
from wardlake.operators.frames import union_by_name
from wardlake.operators.lookup import semi_join, anti_join
from wardlake.plans import (
    allergies,
    followup,
    identity,
    immunization,
    inputs,
    med_errors,
    readmission,
)
from wardlake.plans.run import Run, Table
from wardlake.silver.immunizations import get_visit_context_for_doses
from wardlake.sources.schemas import CLINICAL_EXTRACTS
from wardlake.streaming.batches import StreamJob
from wardlake.streaming.history import (
    History,
    get_batch_fraction,
    load_affected_history,
    commit_documents,
    ingest_batch,
    load_full_history,
)
from wardlake.streaming.revisions import (
    check_contact_keys,
    recompute_followup,
    upsert_link_counts,
    apply_count_deltas,
    read_matching_rows,
)

MEASURES = (
    readmission.readmission_rates_monthly,
    followup.followup_kpi_monthly,
    allergies.ade_rate_monthly,
    med_errors.med_errors_per_1000_members,
    immunization.immunization_coverage,
)

# Rebuild when a batch is at least this fraction of all stored rows, so a rebuild reads at most 4x the batch's rows.
REBUILD_THRESHOLD = 0.25

_MONTHLY_MEMBERS_TABLE = "gold/monthly_members"

# Tables that ``_update_incrementally`` depends on, besides the measures, silver allergies and monthly members.
_INCREMENTAL_TABLES = (
    readmission.silver_encounters,
    readmission.readmission_fact,
    identity.silver_patient_merge,
    followup.notification_counts,
    *followup.SILVER_TABLES,
    followup.followup_attribution,
    allergies.ade_events,
    immunization.immunization_union,
    med_errors.med_errors,
    med_errors.med_error_link_counts,
    med_errors.med_errors_monthly,
)


def update_warehouse(run: Run) -> None:
    """Ingest a batch from any combination of feeds and update the affected tables."""
    check_contact_keys(run)
    ingest_batch(run)
    if get_batch_fraction(run) >= REBUILD_THRESHOLD:
        _rebuild(load_full_history(run))
    else:
        _update_incrementally(load_affected_history(run))
    commit_documents(run)


def _rebuild(run: Run) -> None:
    """Overwrite every table that ``_update_incrementally`` maintains. The run's feeds must contain the full history."""
    # Skip the global sort that publishing applies, because incremental updates keep this table bucketed.
    allergy_df = run.store.replace(
        allergies.silver_allergy.path, allergies.silver_allergy(run)
    )
    run.provide(allergies.silver_allergy, allergy_df)
    run.provide(
        immunization.visit_context,
        get_visit_context_for_doses(inputs.encounters(run), inputs.immunizations(run)),
    )
    run.publish(
        *_INCREMENTAL_TABLES,
        *(
            measure
            for measure in MEASURES
            if measure is not med_errors.med_errors_per_1000_members
        ),
    )
    run.store.replace(
        _MONTHLY_MEMBERS_TABLE,
        _count_monthly_members(readmission.silver_encounters(run)),
    )
    _update_error_rates(run)


def _update_incrementally(history: History) -> None:
    history.run.for_each(
        [
            _update_readmissions,
            _update_followups,
            _update_adverse_events,
            _update_coverage,
        ],
        lambda update: update(history),
    )
    _update_med_errors(history)


def _update_readmissions(history: History) -> None:
    run, patient_ids, _ = history
    tables = (
        readmission.silver_encounters,
        readmission.readmission_fact,
        identity.silver_patient_merge,
    )
    run.hold(*tables)
    updated_encounters, *updated_dfs = (table(run) for table in tables)
    existing_encounters, *existing_dfs = (
        read_matching_rows(run, table, patient_ids, table(run)) for table in tables
    )

    rates_path = readmission.readmission_rates_monthly.path
    totals = apply_count_deltas(
        run,
        rates_path,
        monthly_rates(*existing_dfs),
        monthly_rates(*updated_dfs),
        RATE_KEY,
        RATE_COUNTS,
    )
    run.store.replace(rates_path, with_readmission_rate(totals))
    old_and_new_counts = _count_monthly_members(
        existing_encounters
    ), _count_monthly_members(updated_encounters)
    run.store.replace(
        _MONTHLY_MEMBERS_TABLE,
        apply_count_deltas(
            run,
            _MONTHLY_MEMBERS_TABLE,
            *old_and_new_counts,
            ["month_start"],
            ["reports", "members"],
        ),
    )
    run.append(*tables, clearing=patient_ids)


def _count_monthly_members(encounters: DataFrame) -> DataFrame:
    grouped_by_month = encounters.filter(F.isnotnull("admit_ts")).groupBy(
        month_of("admit_ts").alias("month_start")
    )
    return grouped_by_month.agg(
        F.count("*").alias("reports"), F.count_distinct("patient_id").alias("members")
    )


def _update_followups(history: History) -> None:
    _replace_affected_patient_rows(
        history,
        followup.encounter_union,
        followup.notification_counts,
        followup.post_discharge_contacts,
    )
    _replace_affected_patient_rows(history, followup.discharge_notifications)
    recompute_followup(history.run, history.people)


def _update_adverse_events(history: History) -> None:
    run, _, mpi_ids = history
    _replace_affected_patient_rows(history, allergies.silver_allergy)
    month_col = month_of("event_dt").alias("period_month")
    updated_events = run.held(allergies.ade_events)
    affected_events = union_by_name(
        updated_events,
        read_matching_rows(run, allergies.ade_events, mpi_ids, updated_events),
    )
    affected_months = _checkpoint_affected_groups(
        run, "months", affected_events.select(month_col)
    )
    events = semi_join(
        run.store.append(
            allergies.ade_events.path, updated_events, clearing=mpi_ids
        ).select("*", month_col),
        affected_months,
    )
    rates = adverse_events.compute_monthly_rates(
        adverse_events.compute_monthly_counts(events)
    )
    run.store.append(allergies.ade_rate_monthly.path, rates, clearing=affected_months)


def _update_coverage(history: History) -> None:
    run, patient_ids, _ = history
    visits = get_visit_context_for_doses(
        run.store.read(inputs.encounters.path), inputs.immunizations(run)
    )
    run.provide(immunization.visit_context, visits)
    updated_doses = run.held(immunization.immunization_union)
    affected_doses = union_by_name(
        updated_doses,
        read_matching_rows(
            run, immunization.immunization_union, patient_ids, updated_doses
        ),
    )
    affected_slices = _checkpoint_affected_groups(
        run, "slices", affected_doses.select(*SLICE_COLUMNS)
    )
    doses = semi_join(
        run.store.append(
            immunization.immunization_union.path, updated_doses, clearing=patient_ids
        ),
        affected_slices,
    )
    updated_coverage = validate_coverage(
        coverage(enrich_doses(doses, build_vaccine_dimension(doses)))
    )
    run.store.append(
        immunization.immunization_coverage.path,
        updated_coverage,
        clearing=affected_slices,
        key="provider_id",
    )


def _update_med_errors(history: History) -> None:
    """Recompute errors for the affected patients and orders. Retain and relink the patients' other cancelled orders."""
    run, patient_ids, _ = history
    run.provide(
        allergies.silver_allergy,
        read_matching_rows(run, allergies.silver_allergy, patient_ids),
    )
    detected_errors = run.held(med_errors.med_errors)
    patient_keys = patient_ids.select(F.md5("patient_id").alias("patient_key"))
    existing_errors = read_matching_rows(
        run, med_errors.med_errors, patient_keys, detected_errors
    )
    error_ids = run.scratch.hold(
        union_by_name(detected_errors, existing_errors).select("error_id").distinct()
    )
    retained_order_errors = anti_join(
        existing_errors.filter("error_type = 'PROCEDURE'"),
        detected_errors.select("error_id"),
    )
    updated_errors = run.scratch.hold(
        union_by_name(detected_errors, retained_order_errors)
    )

    windows = error_rates.build_encounter_windows(
        run.store.read(readmission.silver_encounters.path), run.settings.link_hours
    )
    link_counts = error_rates.count_links(
        updated_errors, semi_join(windows, updated_errors.select("patient_key"))
    )
    upsert_link_counts(run, link_counts, error_ids)
    run.store.append(med_errors.med_errors.path, updated_errors, clearing=error_ids)
    _update_error_rates(run)


def _update_error_rates(run: Run) -> None:
    rates = error_rates.compute_rate_per_1000_members(
        med_errors.med_errors_monthly(run), run.store.read(_MONTHLY_MEMBERS_TABLE)
    )
    run.store.replace(med_errors.med_errors_per_1000_members.path, rates)


def _replace_affected_patient_rows(history: History, *tables: Table) -> None:
    """Replace each table's rows for the affected master IDs only, as other patients' history may be incomplete."""
    run, _, mpi_ids = history

    def replace_rows(table: Table) -> None:
        run.provide(table, run.scratch.hold(semi_join(table(run), mpi_ids)))
        run.store.append(table.path, table(run), clearing=mpi_ids)

    run.for_each(tables, replace_rows)


def _checkpoint_affected_groups(
    run: Run, name: str, group_keys: DataFrame
) -> DataFrame:
    """Persist and return the group keys to recompute, since a retry may no longer see rows removed from a group."""
    return run.store.replace(f"silver/revised_{name}", group_keys.distinct())


WAREHOUSE = StreamJob(
    "warehouse",
    ("hl7_lines", "ccda_docs", *CLINICAL_EXTRACTS),
    update_warehouse,
    readmission.silver_encounters,
)
