"""Settings that affect the reported measures."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from wardlake.gold.error_rates import LINK_HOURS
from wardlake.gold.followup import FOLLOWUP_HOURS
from wardlake.gold.readmission import READMISSION_DAYS


@dataclass(frozen=True)
class Settings:
    """Run parameters. No measure reads the system clock, so results are deterministic for given settings and inputs.

    Attributes:
        as_of: The reporting timestamp, in UTC.
        readmission_days: The window after a discharge in which an admission counts as a readmission.
        followup_hours: The window for a follow-up contact, and for a readmission that waives the need for one.
        recent_days: The lookback period for the follow-up worklist.
        link_hours: The tolerance around an encounter within which a medication error is still linked to it.
        patient_cutover: Patient records delivered before this date form the initial load; later ones are updates.
        whole_text_keywords: Whether a drug, allergen or follow-up keyword must match the entire text.
        csv_severity_column: The severity column of the allergy extract.
        contact_keys: The join keys between contacts and notifications: ``mpi_id``, both ``mpi_id`` and
            ``encounter_id``, or none.
        hl7_fields: HL7 field position overrides for a sender that deviates from the standard, for example
            ``("PV1.vip_indicator=15", "PV1.loc_facility=3.1")``.
    """

    as_of: datetime
    readmission_days: int = READMISSION_DAYS
    followup_hours: int = FOLLOWUP_HOURS
    recent_days: int = 30
    link_hours: int = LINK_HOURS
    patient_cutover: date = date(2024, 1, 1)
    whole_text_keywords: bool = True
    csv_severity_column: str = "severity"
    contact_keys: Sequence[str] = ("mpi_id",)
    hl7_fields: Sequence[str] = ()
