"""Registry of batch jobs and streams, keyed by CLI name."""

from wardlake.plans import (
    allergies,
    ccda_feed,
    csv_feed,
    followup,
    hl7_feed,
    identity,
    immunization,
    inputs,
    med_errors,
    models,
    readmission,
    records,
    scorecard,
    screening,
)
from wardlake.plans.run import Job, make_publish_job
from wardlake.streaming import ingest, measures, warehouse

JOBS: dict[str, Job] = {
    "land-csv": make_publish_job(inputs.csv_lines),
    "land-hl7": make_publish_job(inputs.hl7_lines),
    "land-ccda": make_publish_job(inputs.ccda_docs),
    "load-csv": csv_feed.load_csv,
    "load-extracts": csv_feed.load_extracts,
    "screen-extracts": screening.screen_extracts,
    "load-hl7": hl7_feed.load_hl7,
    "load-ccda": ccda_feed.load_ccda,
    "load-patients": make_publish_job(identity.silver_patient_load),
    "merge-patients": identity.merge_patient_records,
    "patient-dim": identity.merge_patient_dim,
    "crosswalks": identity.merge_crosswalks,
    "master-index": make_publish_job(
        identity.patient_crosswalk,
        identity.patient_identity_clusters,
        models.patient_matches,
    ),
    "order-results": make_publish_job(hl7_feed.hl7_order_results),
    "observations": make_publish_job(records.silver_observations),
    "visits": make_publish_job(records.silver_visits),
    "allergies": allergies.publish_silver_allergy,
    "allergy-mart": allergies.publish_allergy_mart,
    "adverse-events": allergies.publish_adverse_events,
    "readmission": readmission.publish_readmission_mart,
    "readmission-chains": make_publish_job(readmission.readmission_chains),
    "readmission-risk": make_publish_job(models.readmission_risks),
    "followup": followup.publish_followup,
    "med-errors": med_errors.publish_med_errors,
    "coverage": immunization.publish_coverage,
    "coverage-checks": immunization.publish_coverage_checks,
    "scorecard": make_publish_job(scorecard.kpi_scorecard_monthly),
}

STREAMS = {
    stream.name: stream
    for stream in (
        ingest.HL7_INGEST,
        ingest.CCDA_INGEST,
        ingest.CCDA_SILVER,
        ingest.FOLLOWUP_SILVER,
        measures.ADMISSIONS,
        measures.FOLLOWUP,
        measures.COVERAGE,
        measures.ERROR_RATES,
        warehouse.WAREHOUSE,
    )
}
