"""Input table definitions. Publishing an input writes a copy of it to the bronze layer."""

from wardlake.plans.run import BRONZE, Table
from wardlake.sources.schemas import INPUT_SCHEMAS


def _define_input_table(name: str) -> Table:
    return Table(BRONZE, name, lambda run: run.origin.read(run, name))


INPUTS = {name: _define_input_table(name) for name in INPUT_SCHEMAS}

csv_lines = INPUTS["csv_lines"]
hl7_lines = INPUTS["hl7_lines"]
ccda_docs = INPUTS["ccda_docs"]

patients = INPUTS["patients"]
encounters = INPUTS["encounters"]
careplans = INPUTS["careplans"]
allergies = INPUTS["allergies"]
medications = INPUTS["medications"]
conditions = INPUTS["conditions"]
immunizations = INPUTS["immunizations"]

patient_xref = INPUTS["patient_xref"]
allergen_map = INPUTS["allergen_map"]
