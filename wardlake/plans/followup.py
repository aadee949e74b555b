"""Post-discharge follow-up pipeline, from its three silver tables to the monthly KPI."""

from pyspark.sql import DataFrame

from wardlake.gold import followup
from wardlake.operators.copies import expand_copies
from wardlake.plans import inputs
from wardlake.plans.ccda_feed import get_domain_table
from wardlake.plans.hl7_feed import get_segment_table
from wardlake.plans.identity import master_ids
from wardlake.plans.parsing import materialize_parsed_tables
from wardlake.plans.run import GOLD, SILVER, Run, table
from wardlake.silver import discharges

SEGMENTS = ("PV1", "EVN")
DOMAINS = ("encounters", "plan_of_care")


@table(SILVER)
def encounter_union(run: Run) -> DataFrame:
    """Encounter records from all feeds, with master ids and timestamps."""
    return discharges.encounter_union(
        get_segment_table(run, "PV1"),
        get_domain_table(run, "encounters"),
        inputs.encounters(run),
        master_ids(run),
    )


@table(SILVER)
def notification_counts(run: Run) -> DataFrame:
    """Discharge notifications with occurrence counts."""
    return discharges.count_notifications(
        get_segment_table(run, "EVN"),
        get_segment_table(run, "PV1"),
        get_domain_table(run, "plan_of_care"),
        master_ids(run),
    )


@table(SILVER)
def discharge_notifications(run: Run) -> DataFrame:
    """All discharge notifications, including duplicates."""
    return expand_copies(notification_counts(run))


@table(SILVER)
def post_discharge_contacts(run: Run) -> DataFrame:
    """One contact record per care plan."""
    return discharges.post_discharge_contacts(
        inputs.careplans(run), master_ids(run), run.settings.whole_text_keywords
    )


SILVER_TABLES = (encounter_union, discharge_notifications, post_discharge_contacts)


@table(GOLD)
def followup_first_contacts(run: Run) -> DataFrame:
    """Each distinct notification with the patient's next contact."""
    # Duplicates do not affect the result, so avoid expanding the counts just for this table.
    notifications = (
        discharge_notifications
        if run.has(discharge_notifications)
        else notification_counts
    )
    return followup.find_first_contacts(
        run.held(notifications), post_discharge_contacts(run), run.settings.contact_keys
    )


@table(GOLD)
def readmitted_discharges(run: Run) -> DataFrame:
    """Discharges with a readmission within the follow-up window, and their readmission counts."""
    return followup.find_readmitted_discharges(
        run.held(encounter_union), run.settings.followup_hours
    )


@table(GOLD)
def readmit_pairs(run: Run) -> DataFrame:
    """Discharge-admission pairs within the follow-up window, with occurrence counts."""
    readmitted_df = (
        readmitted_discharges(run) if run.has(readmitted_discharges) else None
    )
    return followup.build_readmit_pairs(
        run.held(encounter_union),
        run.scratch,
        run.settings.followup_hours,
        readmitted_df,
    )


@table(GOLD)
def followup_flags(run: Run) -> DataFrame:
    """Each distinct notification with follow-up and readmission flags."""
    if not run.has(encounter_union):
        materialize_parsed_tables(run, SEGMENTS, DOMAINS)
        run.hold(encounter_union, notification_counts)
    window_hours = run.settings.followup_hours
    return followup.flag_notifications(
        followup_first_contacts(run), readmitted_discharges(run), window_hours
    )


@table(GOLD)
def followup_recent(run: Run) -> DataFrame:
    """Worklist of recent notifications."""
    return followup.get_recent_notifications(
        followup_flags(run), run.settings.as_of, run.settings.recent_days
    )


@table(GOLD)
def followup_attribution(run: Run) -> DataFrame:
    """Flagged notifications attributed to a month, provider, facility and payer."""
    return followup.attribute_notifications(followup_flags(run), encounter_union(run))


@table(GOLD)
def followup_kpi_monthly(run: Run) -> DataFrame:
    """Monthly follow-up KPI."""
    return followup.monthly_followup(followup_attribution(run))


def publish_followup_silver(run: Run) -> None:
    """Overwrite the encounter, notification and contact tables."""
    materialize_parsed_tables(run, SEGMENTS, DOMAINS)
    run.publish(*SILVER_TABLES)


def publish_followup(run: Run) -> None:
    """Overwrite the silver tables and the first contact, readmission, flag, KPI and worklist tables."""
    materialize_parsed_tables(run, SEGMENTS, DOMAINS)
    intermediate_tables = (
        followup_first_contacts,
        readmitted_discharges,
        readmit_pairs,
        followup_flags,
    )
    run.publish(
        *SILVER_TABLES, *intermediate_tables, followup_kpi_monthly, followup_recent
    )
