"""Streaming jobs that update measures incrementally, recomputing only the affected patients, slices or errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.gold import volumes
from wardlake.gold.error_detection import get_latest_errors
from wardlake.gold.error_rates import count_links, flag_in_horizon
from wardlake.gold.immunization import (
    SLICE_COLUMNS,
    coverage,
    enrich_doses,
    validate_coverage,
    build_vaccine_dimension,
)
from wardlake.operators.frames import union_by_name
from wardlake.operators.lookup import semi_join, filter_new_keys
from wardlake.plans import followup, immunization, med_errors, readmission
from wardlake.plans.parsing import materialize_parsed_tables
from wardlake.plans.run import Run
from wardlake.streaming.batches import StreamJob
from wardlake.streaming.ingest import FOLLOWUP_FEEDS
from wardlake.streaming.revisions import (
    recompute_followup,
    upsert_link_counts,
    read_matching_rows,
)

# State table of the IDs already counted for each month.
_COUNTED_IDS = "silver/counted_ids"


def update_admissions(run: Run) -> None:
    """Increment the monthly counts with the IDs not yet counted in their month.

    The IDs are recorded after the counts are written, so a retried batch identifies the same IDs as new.
    """
    monthly_ids = run.scratch.hold(
        volumes.get_monthly_ids(readmission.silver_encounters(run))
    )
    counted_ids = run.store.find(_COUNTED_IDS, near=monthly_ids)
    if counted_ids is not None:
        monthly_ids = run.scratch.hold(
            filter_new_keys(monthly_ids, counted_ids, monthly_ids.columns)
        )
    counts = _union_with_existing(
        volumes.count_ids(monthly_ids), run.stored(readmission.monthly_volumes)
    )
    totals = counts.groupBy("month_start").agg(
        *(F.sum(name).alias(name) for name in volumes.VOLUME_IDS)
    )
    run.store.replace(readmission.monthly_volumes.path, totals)
    run.store.append(_COUNTED_IDS, monthly_ids, key="id")


def update_followup(run: Run) -> None:
    """Recompute the flags on all notifications for the batch's patients and apply the delta to the measure."""
    event_tables = (
        followup.encounter_union,
        followup.notification_counts,
        followup.post_discharge_contacts,
    )
    materialize_parsed_tables(run, followup.SEGMENTS, followup.DOMAINS)
    run.hold(*event_tables)
    mpi_ids = run.scratch.hold(
        union_by_name(
            *(table(run).select("mpi_id") for table in event_tables)
        ).distinct()
    )
    run.append(*event_tables, key="mpi_id")

    # From here on, the event tables resolve to the full history of the affected patients only.
    run.for_each(
        event_tables,
        lambda table: run.provide(
            table, run.scratch.hold(read_matching_rows(run, table, mpi_ids))
        ),
    )
    recompute_followup(run, mpi_ids)


def update_coverage(run: Run) -> None:
    """Enrich the batch's doses and recompute coverage for every month of the affected slices."""
    run.publish_once(immunization.patient_context, immunization.visit_context)
    new_doses = run.held(immunization.immunization_union)
    _enrich_and_store(run, new_doses)
    affected_slices = new_doses.select(*SLICE_COLUMNS)
    updated_coverage = validate_coverage(
        coverage(
            read_matching_rows(run, immunization.immunization_enriched, affected_slices)
        )
    )
    run.store.append(
        immunization.immunization_coverage.path,
        updated_coverage,
        clearing=affected_slices,
        key="provider_id",
    )


def _enrich_and_store(run: Run, new_doses: DataFrame) -> None:
    """Write both the unenriched and the enriched doses.

    An unlisted code takes its lexicographically smallest description as its name, so a new dose can change the
    vaccine name of existing doses. The vaccine dimension is written last so a retry still detects the renamed codes.
    """
    all_doses = run.store.append(immunization.immunization_union.path, new_doses)
    existing_vaccines = run.stored(immunization.dim_vaccine)
    vaccine_names = _union_with_existing(
        new_doses.select("code", F.col("description").alias("vaccine_name")),
        existing_vaccines,
    )
    vaccines = run.scratch.hold(
        build_vaccine_dimension(
            vaccine_names.withColumnRenamed("vaccine_name", "description")
        )
    )

    renamed_codes = (
        vaccines.limit(0)
        if existing_vaccines is None
        else existing_vaccines.subtract(vaccines)
    ).select("code")
    if renamed_codes.isEmpty():
        doses, renamed_codes = new_doses, None
    else:
        doses = union_by_name(
            new_doses.join(renamed_codes, "code", "left_anti"),
            semi_join(all_doses, renamed_codes),
        )
    run.store.append(
        immunization.immunization_enriched.path,
        enrich_doses(doses, vaccines),
        renamed_codes,
        key="provider_id",
    )
    run.store.replace(immunization.dim_vaccine.path, vaccines)


def update_error_rates(run: Run) -> None:
    """Detect errors in the batch's prescriptions, upsert the latest incident of each, and update the rates.

    The first batch also writes the reference tables used to check prescriptions and ingests the cancelled orders.
    Use the warehouse stream to also track changes to allergies, diagnoses, orders and visits.
    """
    is_first_batch = not run.store.version(med_errors.med_errors.path)
    if is_first_batch:
        materialize_parsed_tables(run, med_errors.SEGMENTS, med_errors.DOMAINS)
    reference_tables = (
        med_errors.allergy_terms,
        med_errors.diagnosis_terms,
        med_errors.encounter_windows,
    )
    run.publish_once(*reference_tables, readmission.monthly_volumes)

    detected_errors = run.held(med_errors.latest_prescription_errors)
    if is_first_batch:
        errors_to_merge = med_errors.latest_order_errors(run)
    else:
        errors_to_merge = read_matching_rows(
            run, med_errors.med_errors, detected_errors.select("error_id")
        )
    updated_errors = run.scratch.hold(
        flag_in_horizon(
            get_latest_errors(union_by_name(detected_errors, errors_to_merge)),
            run.settings.as_of,
        )
    )
    error_ids = updated_errors.select("error_id")

    # Write the errors after their link counts, because a retry uses this table to determine which errors exist.
    windows = semi_join(
        med_errors.encounter_windows(run), updated_errors.select("patient_key")
    )
    upsert_link_counts(run, count_links(updated_errors, windows), error_ids)
    run.store.append(med_errors.med_errors.path, updated_errors, clearing=error_ids)
    run.publish(med_errors.med_errors_per_1000_members)


def _union_with_existing(df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    return (
        df if existing_df is None else df.unionByName(existing_df.select(*df.columns))
    )


ADMISSIONS = StreamJob(
    "admissions",
    ("encounters", "hl7_lines", "ccda_docs"),
    update_admissions,
    readmission.monthly_volumes,
)
FOLLOWUP = StreamJob(
    "followup", FOLLOWUP_FEEDS, update_followup, followup.encounter_union
)
COVERAGE = StreamJob(
    "coverage",
    ("immunizations", "ccda_docs"),
    update_coverage,
    immunization.immunization_union,
)
ERROR_RATES = StreamJob(
    "med-errors", ("medications",), update_error_rates, med_errors.med_errors
)
