"""Silver encounters and the readmission mart built on them."""

from pyspark.sql import DataFrame

from wardlake.gold import readmission, volumes
from wardlake.plans import inputs
from wardlake.plans.ccda_feed import get_domain_table
from wardlake.plans.hl7_feed import get_segment_table
from wardlake.plans.identity import patient_records, silver_patient_merge
from wardlake.plans.run import GOLD, SILVER, Run, table
from wardlake.silver import encounters


@table(SILVER)
def silver_encounters(run: Run) -> DataFrame:
    """Conform encounter records from all feeds, keeping their source IDs."""
    return encounters.conform_encounters(
        inputs.encounters(run),
        get_segment_table(run, "PV1"),
        get_domain_table(run, "encounters"),
    )


@table(SILVER)
def encounter_classes(run: Run) -> DataFrame:
    """Return the silver encounters with their standard class and length of stay."""
    return encounters.classify_encounters(silver_encounters(run))


@table(GOLD)
def monthly_volumes(run: Run) -> DataFrame:
    """Count distinct admissions and members per month."""
    return volumes.compute_monthly_volumes(silver_encounters(run))


@table(GOLD)
def readmission_fact(run: Run) -> DataFrame:
    """Return each discharge with its readmissions."""
    run.hold(silver_encounters)
    return readmission.readmission_fact(
        encounter_classes(run), run.settings.readmission_days
    )


@table(GOLD)
def readmission_patient_dim(run: Run) -> DataFrame:
    """Build the patient dimension for the readmission fact table."""
    _materialize_encounters_and_patients(run)
    return readmission.build_patient_dimension(
        silver_patient_merge(run), readmission.get_discharges(encounter_classes(run))
    )


@table(GOLD)
def readmission_rates_monthly(run: Run) -> DataFrame:
    """Compute readmission rates by month, origin class and gender."""
    _materialize_encounters_and_patients(run)
    return readmission.monthly_rates(readmission_fact(run), silver_patient_merge(run))


@table(GOLD)
def readmission_chains(run: Run) -> DataFrame:
    """Return each stay with the number of consecutive readmissions that follow it."""
    stays = run.scratch.hold(readmission.deduplicate_stays(encounter_classes(run)))
    return readmission.build_readmission_chains(
        stays, run.scratch, run.settings.readmission_days
    )


def publish_readmission_fact(run: Run) -> None:
    """Overwrite the silver encounters and the fact table, so late-arriving encounters update earlier discharges."""
    run.publish(silver_encounters, readmission_fact)


def publish_readmission_mart(run: Run) -> None:
    """Overwrite the silver encounters, the fact table, its patient dimension and the monthly rates."""
    run.hold(silver_patient_merge)
    run.publish(
        silver_encounters,
        readmission_fact,
        readmission_patient_dim,
        readmission_rates_monthly,
    )


def _materialize_encounters_and_patients(run: Run) -> None:
    if not run.has(silver_patient_merge):
        run.hold(silver_encounters, patient_records)
