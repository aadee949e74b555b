"""C-CDA clinical domain definitions: section matching and statement extraction rules.

Each extraction rule is a column expression that maps a section to an array of clinical statements.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.feeds import ccda_narrative as narrative
from wardlake.functions.text import first_non_empty, null_if_empty, trim
from wardlake.sources.xml import Each, First, Only, Shape

STATEMENT_FIELDS = (
    "start_raw",
    "stop_raw",
    "description",
    "code_system",
    "code",
    "value",
    "unit",
)

_EVENT_FIELDS = ("start_raw", "description", "code_system", "code")
_PERIOD_FIELDS = (*_EVENT_FIELDS, "stop_raw")
_MEASUREMENT_FIELDS = (*_EVENT_FIELDS, "value", "unit")


@dataclass(frozen=True)
class Domain:
    """Matching and extraction rules for one category of clinical statement.

    A section matches if the ``title`` regex is found in its lowercased title, or if it has one of ``codes``
    or the ``template`` ID. ``statements`` then populates the domain's ``fields`` from the section's ``parts``.
    """

    title: str
    parts: Mapping[str, Shape]
    statements: Callable[[Column], Column]
    fields: tuple[str, ...]
    codes: tuple[str, ...] = ()
    template: str | None = None

    def is_fed_by(self, section: Column) -> Column:
        """Return whether the section matches this domain. A section may match several domains."""
        is_match = F.lower(section["title"]).rlike(self.title)
        if self.codes:
            is_match |= trim(section["code"]).isin(*self.codes)
        if self.template:
            is_match |= F.array_contains(section["templates"], self.template)
        return is_match


def get_section_parts(domains: Sequence[Domain]) -> dict[str, Shape]:
    """Return the section parts required by ``domains``.

    Each part is extracted only from sections that may match a domain that uses it.
    """

    def build_filters(consumers: list[Domain]) -> tuple[tuple[str | Each, str], ...]:
        patterns = {
            "title": [domain.title.replace(r"\z", r"\Z") for domain in consumers],
            "code/@code": [
                re.escape(code) for domain in consumers for code in domain.codes
            ],
            _TEMPLATES: [
                re.escape(domain.template) for domain in consumers if domain.template
            ],
        }
        return tuple(
            (shape, "|".join(regexes)) for shape, regexes in patterns.items() if regexes
        )

    parts = {name: shape for domain in domains for name, shape in domain.parts.items()}
    return {
        name: Only(
            build_filters([domain for domain in domains if name in domain.parts]),
            parts[name],
        )
        for name in parts
    }


_TEMPLATES = Each("templateId", "@root")

# XML extraction shapes for the elements of a clinical statement.
_TIME = First(
    "effectiveTime",
    {"at": "@value", "low": First("low", {"at": "@value"}), "high": "high/@value"},
)
_CONCEPT = {"code": "@code", "system": "@codeSystemName", "display": "@displayName"}
_CODE = First("code", {**_CONCEPT, "text": "originalText"})
_ACTIVITY = {"time": _TIME, "code": _CODE}
_MATERIAL = ".//consumable//manufacturedProduct//manufacturedMaterial"

_OBSERVATION = {
    **_ACTIVITY,
    "value": First("value", {**_CONCEPT, "number": "@value", "unit": "@unit"}),
}
_ANSWER = {
    **_ACTIVITY,
    "value": First("value", {**_CONCEPT, "text": ".", "unit": "@unit"}),
}
_DOSE = {"time": _TIME, "code": First(f"{_MATERIAL}//code", _CONCEPT)}
_PRESCRIPTION = {
    "low": First(".//low", "@value"),
    "high": First(".//high", "@value"),
    "code": First(
        f"{_MATERIAL}//code",
        {**_CONCEPT, "text": "originalText", "system_id": "@codeSystem"},
    ),
    "name": First(f"{_MATERIAL}//name", "."),
}
_ALLERGY = {
    "time": _TIME,
    "substance": First(
        ".//participant/participantRole/playingEntity", {"code": _CODE, "name": "name"}
    ),
}

# Elements that can contain an entry's statement, in priority order.
_ACT_KINDS = ("act", "observation")
_TREATMENT_KINDS = ("act", "procedure", "observation")


def _build_shapes_by_kind(kinds: tuple[str, ...], shape: Shape) -> dict[str, Shape]:
    return {kind: First(kind, shape) for kind in kinds}


_TREATMENT = _build_shapes_by_kind(_TREATMENT_KINDS, _ACTIVITY)
_OBSERVATIONS = {"observations": Each(".//observation", _OBSERVATION)}


def _build_statement(**values: Column) -> Column:
    null_string = F.lit(None).cast("string")
    return F.struct(
        *(values.get(name, null_string).alias(name) for name in STATEMENT_FIELDS)
    )


def _extract_interval(time: Column) -> dict[str, Column]:
    return {"start_raw": time["low"]["at"], "stop_raw": time["high"]}


def _extract_point_or_interval(time: Column) -> dict[str, Column]:
    return {
        "start_raw": first_non_empty(time["at"], time["low"]["at"]),
        "stop_raw": time["high"],
    }


def _extract_concept(concept: Column) -> dict[str, Column]:
    return {
        "description": concept["display"],
        "code_system": concept["system"],
        "code": concept["code"],
    }


def _extract_label(code: Column) -> Column:
    return first_non_empty(code["display"], code["text"])


def _extract_activity(activity: Column) -> dict[str, Column]:
    code = activity["code"]
    return {
        **_extract_point_or_interval(activity["time"]),
        "description": _extract_label(code),
        "code": code["code"],
    }


def _build_planned_statement(activity: Column) -> Column:
    return _build_statement(**_extract_activity(activity))


def _get_first_child(parent: Column, kinds: tuple[str, ...]) -> Column:
    return F.coalesce(*(parent[kind] for kind in kinds))


def _get_first_children(parents: Column, kinds: tuple[str, ...]) -> Column:
    return F.array_compact(
        F.transform(parents, lambda parent: _get_first_child(parent, kinds))
    )


def _extract_table_statements(
    section: Column, parse_row: Callable[[Column], Column]
) -> Column:
    rows_with_headers = F.filter(
        narrative.extract_table_rows(section),
        lambda row: F.array_size(row["headers"]) > 0,
    )
    return F.transform(rows_with_headers, parse_row)


def _extract_list_statements(section: Column) -> Column:
    return F.transform(
        narrative.extract_list_items(section),
        lambda item: _build_statement(description=item),
    )


def _first_non_empty_array(*arrays: Column) -> Column:
    return F.get(
        F.filter(F.array(*arrays), lambda statements: F.array_size(statements) > 0), 0
    )


def _extract_medications(section: Column) -> Column:
    def parse_prescription(prescription: Column) -> Column:
        drug = prescription["code"]
        return _build_statement(
            start_raw=prescription["low"],
            stop_raw=prescription["high"],
            description=F.when(drug.isNull(), prescription["name"]).otherwise(
                _extract_label(drug)
            ),
            code_system=first_non_empty(drug["system"], drug["system_id"]),
            code=drug["code"],
        )

    return F.transform(F.array_compact(section["prescriptions"]), parse_prescription)


def _extract_measurements(section: Column) -> Column:
    def parse_observation(obs: Column) -> Column:
        concept = _extract_concept(obs["code"]) | {"code_system": F.lit("LOINC")}
        value = obs["value"]
        return _build_statement(
            **_extract_point_or_interval(obs["time"]),
            **concept,
            value=value["number"],
            unit=value["unit"],
        )

    return F.transform(section["observations"], parse_observation)


def _extract_problems(section: Column) -> Column:
    return F.transform(
        section["observations"],
        lambda obs: _build_statement(
            **_extract_interval(obs["time"]), **_extract_concept(obs["value"])
        ),
    )


def _extract_procedures(section: Column) -> Column:
    return F.transform(
        section["procedures"],
        lambda procedure: _build_statement(
            **_extract_activity(procedure), code_system=procedure["code"]["system"]
        ),
    )


def _extract_encounters(section: Column) -> Column:
    return F.transform(
        section["encounters"],
        lambda visit: _build_statement(
            **_extract_interval(visit["time"]), **_extract_concept(visit["code"])
        ),
    )


def _extract_immunizations(section: Column) -> Column:
    return F.transform(
        section["doses"],
        lambda dose: _build_statement(
            **_extract_point_or_interval(dose["time"]), **_extract_concept(dose["code"])
        ),
    )


def _extract_allergies(section: Column) -> Column:
    def parse_entry(allergy: Column) -> Column:
        time = allergy["time"]
        substance = allergy["substance"]
        code = substance["code"]
        return _build_statement(
            start_raw=F.when(time["low"].isNull(), time["at"]).otherwise(
                time["low"]["at"]
            ),
            stop_raw=time["high"],
            description=first_non_empty(
                code["display"], code["text"], substance["name"]
            ),
            code=code["code"],
        )

    def parse_row(row: Column) -> Column:
        description = narrative.get_cell(row, "description", "substance", "allergen")
        return _build_statement(
            **narrative.extract_times_and_code(row), description=description
        )

    entries = F.transform(
        _get_first_children(section["allergy_entries"], _ACT_KINDS), parse_entry
    )
    return _first_non_empty_array(
        entries, _extract_table_statements(section, parse_row)
    )


def _extract_plan_of_care(section: Column) -> Column:
    def parse_row(row: Column) -> Column:
        description = narrative.get_cell(
            row, "description", "plan", "care plan", "activity"
        )
        return _build_statement(
            **narrative.extract_times_and_code(row), description=description
        )

    entries = F.transform(
        _get_first_children(section["plan_entries"], _ACT_KINDS),
        _build_planned_statement,
    )
    return _first_non_empty_array(
        entries,
        _extract_table_statements(section, parse_row),
        _extract_list_statements(section),
    )


def _extract_social_history(section: Column) -> Column:
    def parse_entry(obs: Column) -> Column:
        answer = obs["value"]
        value = first_non_empty(answer["display"], answer["code"], answer["text"])
        return _build_statement(
            **_extract_activity(obs), value=value, unit=answer["unit"]
        )

    def parse_row(row: Column) -> Column:
        return _build_statement(
            **narrative.extract_times_and_code(row),
            description=narrative.get_cell(row, "description", "item", "topic"),
            value=narrative.get_cell(row, "value", "result", "answer"),
            unit=narrative.get_cell(row, "unit"),
        )

    entries = F.transform(F.array_compact(section["answers"]), parse_entry)
    return _first_non_empty_array(
        entries,
        _extract_table_statements(section, parse_row),
        _extract_list_statements(section),
    )


def _extract_plan_of_treatment(section: Column) -> Column:
    def get_planned_activities(entry: Column) -> Column:
        direct = _get_first_child(entry, _TREATMENT_KINDS)
        nested = _get_first_children(entry["grouped"], _TREATMENT_KINDS)
        return F.when(direct.isNull(), nested).otherwise(F.array(direct))

    def parse_row(row: Column) -> Column:
        goal = narrative.get_cell(row, "goal", "care goal")
        steps = narrative.get_cell(
            row, "instructions", "plan", "care plan", "activity", "intervention"
        )
        goal_and_steps = F.concat_ws("; ", null_if_empty(goal), null_if_empty(steps))
        return _build_statement(
            start_raw=narrative.get_cell(
                row, *narrative.START_HEADERS, "date/time", "date", "time"
            ),
            stop_raw=narrative.get_cell(row, *narrative.STOP_HEADERS),
            description=first_non_empty(
                goal_and_steps, narrative.get_cell(row, "description")
            ),
        )

    activities = F.flatten(
        F.array_compact(
            F.transform(section["treatment_entries"], get_planned_activities)
        )
    )
    return _first_non_empty_array(
        F.transform(activities, _build_planned_statement),
        _extract_table_statements(section, parse_row),
        _extract_list_statements(section),
    )


DOMAINS = {
    "medications": Domain(
        title=r"\Amedication",
        parts={
            "prescriptions": Each(
                ".//entry", First(".//substanceAdministration", _PRESCRIPTION)
            )
        },
        statements=_extract_medications,
        fields=_PERIOD_FIELDS,
    ),
    "vitals": Domain(
        "vital", _OBSERVATIONS, _extract_measurements, _MEASUREMENT_FIELDS
    ),
    "results": Domain(
        "result", _OBSERVATIONS, _extract_measurements, _MEASUREMENT_FIELDS
    ),
    "problems": Domain("problem", _OBSERVATIONS, _extract_problems, _PERIOD_FIELDS),
    "procedures": Domain(
        "procedure|surger",
        {"procedures": Each(".//procedure", _ACTIVITY)},
        _extract_procedures,
        _PERIOD_FIELDS,
    ),
    "encounters": Domain(
        "encounter",
        {"encounters": Each(".//encounter", _ACTIVITY)},
        _extract_encounters,
        _PERIOD_FIELDS,
    ),
    "immunizations": Domain(
        "immunization",
        {"doses": Each(".//substanceAdministration", _DOSE)},
        _extract_immunizations,
        _EVENT_FIELDS,
    ),
    "functional_status": Domain(
        "functional", _OBSERVATIONS, _extract_measurements, _MEASUREMENT_FIELDS
    ),
    "allergies": Domain(
        title="allerg",
        codes=("48765-2", "29299-5"),
        parts={
            "allergy_entries": Each(
                "entry", _build_shapes_by_kind(_ACT_KINDS, _ALLERGY)
            ),
            **narrative.NARRATIVE,
        },
        statements=_extract_allergies,
        fields=_PERIOD_FIELDS,
    ),
    "plan_of_care": Domain(
        title=r"plan of care|care plan|\Aplan\z",
        parts={
            "plan_entries": Each("entry", _build_shapes_by_kind(_ACT_KINDS, _ACTIVITY)),
            **narrative.NARRATIVE,
        },
        statements=_extract_plan_of_care,
        fields=_PERIOD_FIELDS,
    ),
    "social_history": Domain(
        title="social",
        parts={
            "answers": Each("entry", First("observation", _ANSWER)),
            **narrative.NARRATIVE,
        },
        statements=_extract_social_history,
        fields=STATEMENT_FIELDS,
    ),
    "plan_of_treatment": Domain(
        title=r"plan of care|care plan|\Aplan\z|plan of treatment",
        codes=("18776-5",),
        template="2.16.840.1.113883.10.20.22.2.10",
        parts={
            "templates": _TEMPLATES,
            "treatment_entries": Each(
                "entry",
                {
                    **_TREATMENT,
                    "grouped": First("organizer", Each("component", _TREATMENT)),
                },
            ),
            **narrative.NARRATIVE,
        },
        statements=_extract_plan_of_treatment,
        fields=_PERIOD_FIELDS,
    ),
}

# The eleven domains loaded as tables. Excludes plan_of_treatment, which is a broader variant of plan_of_care.
LOADED_DOMAINS = tuple(name for name in DOMAINS if name != "plan_of_treatment")
MEASUREMENT_DOMAINS = ("results", "vitals", "functional_status")
