"""Run the expensive HL7 and C-CDA parsing once for all tables that a job reads."""

from collections.abc import Sequence

from wardlake.plans.ccda_feed import materialize_domains
from wardlake.plans.hl7_feed import materialize_segments
from wardlake.plans.run import Run


def materialize_parsed_tables(
    run: Run, segments: Sequence[str], domains: Sequence[str]
) -> None:
    """Materialize the given HL7 segment and C-CDA domain tables to avoid recomputation. Results are unaffected."""
    steps = [
        lambda: materialize_segments(run, segments),
        lambda: materialize_domains(run, domains),
    ]
    run.for_each(steps, lambda step: step())
