"""Silver immunizations and the coverage mart."""

from pyspark.sql import DataFrame

from wardlake.gold import immunization
from wardlake.plans import inputs
from wardlake.plans.ccda_feed import get_domain_table
from wardlake.plans.run import GOLD, SILVER, Run, table
from wardlake.silver import immunizations


@table(SILVER)
def patient_context(run: Run) -> DataFrame:
    """Patient attributes used to enrich dose records."""
    return immunizations.get_patient_context(inputs.patients(run))


@table(SILVER)
def visit_context(run: Run) -> DataFrame:
    """Visit attributes used to enrich dose records."""
    return immunizations.get_visit_context(inputs.encounters(run))


@table(SILVER)
def immunization_union(run: Run) -> DataFrame:
    """All reported doses, conformed to one schema."""
    return immunizations.conform_doses(
        inputs.immunizations(run),
        get_domain_table(run, "immunizations"),
        patient_context(run),
        visit_context(run),
    )


@table(GOLD)
def dim_vaccine(run: Run) -> DataFrame:
    """Vaccine dimension with the group and name of each code in use."""
    return immunization.build_vaccine_dimension(immunization_union(run))


@table(GOLD)
def dim_date(run: Run) -> DataFrame:
    """Date dimension covering the full range of dose dates."""
    return immunization.build_date_dimension(immunization_union(run))


@table(GOLD)
def dim_location(run: Run) -> DataFrame:
    """Location dimension with each city and state found in the dose records."""
    return immunization.build_location_dimension(immunization_union(run))


@table(GOLD)
def immunization_enriched(run: Run) -> DataFrame:
    """Doses with a non-null date, enriched with vaccine group and name."""
    return immunization.enrich_doses(run.held(immunization_union), dim_vaccine(run))


@table(GOLD)
def immunization_coverage(run: Run) -> DataFrame:
    """Coverage per month, vaccine group and slice. Evaluation fails if any ratio is invalid."""
    return immunization.validate_coverage(
        immunization.coverage(immunization_enriched(run))
    )


@table(GOLD)
def unchecked_coverage(run: Run) -> DataFrame:
    """Coverage including any invalid rows, so that the data quality checks can report them."""
    if run.has(immunization_coverage):
        return immunization_coverage(run)
    return immunization.coverage(immunization_enriched(run))


@table(GOLD)
def coverage_checks(run: Run) -> DataFrame:
    """Count of coverage rows flagged by each data quality check."""
    return immunization.summarize_coverage_checks(unchecked_coverage(run))


@table(GOLD)
def coverage_findings(run: Run) -> DataFrame:
    """Coverage rows flagged by the data quality checks."""
    return immunization.find_coverage_issues(unchecked_coverage(run))


def publish_coverage(run: Run) -> None:
    """Overwrite the dose table, its three dimensions, the enriched doses and the coverage table.

    If a numerator exceeds its denominator, the job fails and the existing coverage table is left unchanged.
    """
    run.publish(
        immunization_union,
        dim_vaccine,
        dim_date,
        dim_location,
        immunization_enriched,
        immunization_coverage,
    )


def publish_coverage_checks(run: Run) -> None:
    """Overwrite the coverage check summary and the table of flagged rows."""
    if not run.has(immunization_coverage):
        run.hold(unchecked_coverage)
    run.publish(coverage_checks, coverage_findings)
