"""Medication error tables, from detection through monthly rates."""

import logging

from pyspark.sql import DataFrame

from wardlake.gold import error_detection, error_rates
from wardlake.operators.frames import union_by_name
from wardlake.plans import inputs
from wardlake.plans.allergies import silver_allergy
from wardlake.plans.ccda_feed import get_domain_table
from wardlake.plans.hl7_feed import get_segment_table, materialize_segments
from wardlake.plans.parsing import materialize_parsed_tables
from wardlake.plans.readmission import monthly_volumes, silver_encounters
from wardlake.plans.run import GOLD, SILVER, Run, Table, table
from wardlake.silver import clinical_terms

_log = logging.getLogger(__name__)

# Segments and domains needed for detection, plus those needed to link errors to encounters.
_DETECTION_SEGMENTS = ("AL1", "DG1", "ORC", "OBR")
_DETECTION_DOMAINS = ("medications", "allergies", "problems")
SEGMENTS = (*_DETECTION_SEGMENTS, "PV1")
DOMAINS = (*_DETECTION_DOMAINS, "encounters")


@table(SILVER)
def medication_terms(run: Run) -> DataFrame:
    """Return all prescriptions, normalized for error detection."""
    return clinical_terms.extract_medication_terms(
        inputs.medications(run), get_domain_table(run, "medications")
    )


@table(SILVER)
def allergy_terms(run: Run) -> DataFrame:
    """Return all silver allergies, normalized for error detection."""
    return clinical_terms.extract_allergy_terms(silver_allergy(run))


@table(SILVER)
def diagnosis_terms(run: Run) -> DataFrame:
    """Return all diagnoses, normalized for error detection."""
    return clinical_terms.extract_diagnosis_terms(
        inputs.conditions(run),
        get_segment_table(run, "DG1"),
        get_domain_table(run, "problems"),
    )


@table(GOLD)
def contraindication_rules(run: Run) -> DataFrame:
    """Return the stored rules, falling back to the seed rules. Users edit this table, so jobs never overwrite it."""
    stored_rules = run.store.find(contraindication_rules.path)
    return (
        error_detection.create_seed_rules(run.spark)
        if stored_rules is None
        else stored_rules
    )


@table(SILVER)
def latest_prescriptions(run: Run) -> DataFrame:
    """Return the latest prescription for each patient and drug."""
    return error_detection.get_latest_prescriptions(medication_terms(run))


@table(GOLD)
def latest_conflicts(run: Run) -> DataFrame:
    """Detect drug-allergy conflicts in the latest prescriptions."""
    run.hold(latest_prescriptions, allergy_terms)
    return error_detection.detect_allergy_conflicts(
        latest_prescriptions(run), allergy_terms(run)
    )


@table(GOLD)
def latest_contraindications(run: Run) -> DataFrame:
    """Detect contraindications in the latest prescriptions."""
    prescriptions = run.held(latest_prescriptions)
    return error_detection.detect_contraindications(
        prescriptions, diagnosis_terms(run), contraindication_rules(run)
    )


@table(GOLD)
def latest_prescription_errors(run: Run) -> DataFrame:
    """Union the allergy conflicts and contraindications of the latest prescriptions."""
    return union_by_name(latest_conflicts(run), latest_contraindications(run))


@table(GOLD)
def latest_order_errors(run: Run) -> DataFrame:
    """Detect cancelled orders, using only the order controls that can determine an error's latest row."""
    controls = error_detection.select_candidate_controls(
        error_detection.extract_order_controls(get_segment_table(run, "ORC"))
    )
    return error_detection.detect_cancelled_orders(
        get_segment_table(run, "OBR"), controls, run.scratch
    )


@table(GOLD)
def drug_allergy_conflicts(run: Run) -> DataFrame:
    """Return all conflicting prescription-allergy pairs, with occurrence counts."""
    return _detect_all_incidents(run, latest_conflicts)


@table(GOLD)
def drug_contraindications(run: Run) -> DataFrame:
    """Return all contraindicated prescription-diagnosis pairs, with occurrence counts."""
    return _detect_all_incidents(run, latest_contraindications)


@table(GOLD)
def cancelled_orders(run: Run) -> DataFrame:
    """Return each cancelled request joined to all of its order controls, with occurrence counts."""
    materialize_segments(run, ["ORC", "OBR"])
    controls = error_detection.extract_order_controls(get_segment_table(run, "ORC"))
    return error_detection.detect_cancelled_orders(
        get_segment_table(run, "OBR"), controls, run.scratch
    )


@table(GOLD)
def med_errors_detected(run: Run) -> DataFrame:
    """Return the error fact table before deduplication, with occurrence counts."""
    return union_by_name(
        cancelled_orders(run), _detect_all_incidents(run, latest_prescription_errors)
    )


@table(GOLD)
def med_errors(run: Run) -> DataFrame:
    """Deduplicate errors, keeping the latest incident of each."""
    materialize_parsed_tables(run, _DETECTION_SEGMENTS, _DETECTION_DOMAINS)
    run.hold(latest_prescription_errors, latest_order_errors)
    latest_errors = error_detection.get_latest_errors(
        union_by_name(latest_prescription_errors(run), latest_order_errors(run))
    )
    return error_rates.flag_in_horizon(latest_errors, run.settings.as_of)


@table(GOLD)
def med_errors_in_horizon(run: Run) -> DataFrame:
    """Return errors within the reporting horizon, excluding very old and future-dated ones."""
    return med_errors(run).filter("in_horizon")


@table(GOLD)
def encounter_windows(run: Run) -> DataFrame:
    """Return the time window used to link errors to each encounter."""
    return error_rates.build_encounter_windows(
        silver_encounters(run), run.settings.link_hours
    )


@table(GOLD)
def med_errors_linked(run: Run) -> DataFrame:
    """Link each error to every encounter whose window contains it, with occurrence counts."""
    return error_rates.link_errors(
        run.held(med_error_link_counts), encounter_windows(run), run.scratch
    )


@table(GOLD)
def med_errors_nearest(run: Run) -> DataFrame:
    """Link each error to the nearest encounter whose window contains it."""
    _materialize_errors_and_encounters(run)
    return error_rates.link_nearest_encounter(med_errors(run), encounter_windows(run))


@table(GOLD)
def med_errors_enriched(run: Run) -> DataFrame:
    """Return the linked errors with missing context filled in."""
    return error_rates.fill_missing_context(med_errors_linked(run))


@table(GOLD)
def med_error_link_counts(run: Run) -> DataFrame:
    """Return each error with its linked row count."""
    _materialize_errors_and_encounters(run)
    return error_rates.count_links(med_errors(run), encounter_windows(run))


@table(GOLD)
def med_errors_monthly(run: Run) -> DataFrame:
    """Count linked error rows per month."""
    return error_rates.monthly_errors(med_error_link_counts(run))


@table(GOLD)
def med_errors_per_1000_members(run: Run) -> DataFrame:
    """Compute the monthly error rate per 1,000 members."""
    return error_rates.compute_rate_per_1000_members(
        med_errors_monthly(run), monthly_volumes(run)
    )


@table(GOLD)
def med_errors_per_1000_encounters(run: Run) -> DataFrame:
    """Compute the monthly error rate per 1,000 encounters."""
    return error_rates.compute_rate_per_1000_encounters(
        med_errors_monthly(run), monthly_volumes(run)
    )


@table(GOLD)
def med_error_checks(run: Run) -> DataFrame:
    """Return a single row of data quality metrics for the error tables."""
    return error_rates.compute_quality_metrics(run.held(med_error_link_counts))


def publish_med_errors(run: Run) -> None:
    """Overwrite all medication error tables and both rate tables, then log data quality metrics."""
    materialize_parsed_tables(run, SEGMENTS, DOMAINS)
    run.publish_once(contraindication_rules)
    run.hold(latest_prescriptions, allergy_terms, silver_encounters)
    detail_tables = (med_errors_detected, med_errors_linked, med_errors_enriched)
    monthly_tables = (
        med_errors_monthly,
        monthly_volumes,
        med_errors_per_1000_members,
        med_errors_per_1000_encounters,
    )
    run.publish(
        med_errors,
        med_errors_in_horizon,
        med_error_link_counts,
        *detail_tables,
        *monthly_tables,
        med_error_checks
    )
    _log.info(
        "Medication error checks: %s",
        med_error_checks(run).first().asDict(recursive=True),
    )


def _detect_all_incidents(run: Run, latest_errors: Table) -> DataFrame:
    return error_detection.expand_to_all_incidents(
        run.held(latest_errors), medication_terms(run), run.scratch
    )


def _materialize_errors_and_encounters(run: Run) -> None:
    if not run.has(med_errors):
        materialize_parsed_tables(run, SEGMENTS, DOMAINS)
        run.hold(med_errors, silver_encounters)
