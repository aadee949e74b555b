"""The eleven HL7 segment tables, each defined by a layout that maps columns to field positions."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.feeds.hl7_messages import LINE_KEY, PATIENT_COMPONENTS
from wardlake.functions import hl7
from wardlake.functions.reuse import reused
from wardlake.functions.text import WHITE_SPACE, null_if_empty, trim
from wardlake.functions.times import compact_wall_clock, hl7_instant, leading_date
from wardlake.sources.inputs import InputError

# A layout maps each column name to a field number, a (field, component) pair, or a function that derives the
# column from those positional columns.
Position = int | tuple[int, int]
Layout = Mapping[str, Position | Callable[[], Column]]

MESSAGE_COLUMNS = (*LINE_KEY, "message_id", *PATIENT_COMPONENTS)

# The leading components of HL7's composite types.
_CODED = ("code", "desc")
_CODED_WITH_SYSTEM = ("code", "text", "system")
_NAME = ("last_name", "first_name", "middle_name")
_ADDRESS = ("street_1", "street_2", "city", "state", "postal")
_DOCTOR = ("id", "last_name", "first_name")


def _build_component_layout(field: int, prefix: str, names: tuple[str, ...]) -> Layout:
    return {
        prefix + name: (field, component)
        for component, name in enumerate(names, start=1)
    }


def _build_time_layout(field: int, name: str) -> Layout:
    return {f"{name}_raw": field, f"{name}_tz": lambda: hl7_instant(f"{name}_raw")}


def _birth_wall_clock() -> Column:
    return F.coalesce(
        compact_wall_clock("dob_raw", r"\d{14}"),
        compact_wall_clock("dob_raw", r"\d{8}"),
    )


def _extract_room() -> Column:
    return null_if_empty(F.ltrim("_room", F.lit("-" + WHITE_SPACE)))


def _extract_reactions() -> Column:
    return F.sort_array(hl7.split_repeats("reaction_raw"))


# Field positions from the HL7 v2 standard. Columns prefixed with "_" are intermediate and excluded from the output.
LAYOUTS: dict[str, Layout] = {
    "PID": {
        "patient_id_list": 3,
        **_build_component_layout(5, "", _NAME),
        "dob_raw": 7,
        "dob_date": lambda: leading_date("dob_raw"),
        "dob_ntz": _birth_wall_clock,
        "dob_tz": lambda: hl7_instant("dob_raw"),
        "sex": 8,
        **_build_component_layout(
            11, "", ("street_1", "street_2", "city", "state", "postal_code", "country")
        ),
    },
    "EVN": {
        "event_type_code": 1,
        **_build_time_layout(2, "recorded_dt"),
        **_build_time_layout(3, "planned_dt"),
        "event_reason_code": 4,
        "operator_id_raw": 5,
        **_build_time_layout(6, "event_occurred"),
        "event_facility": 7,
    },
    "AL1": {
        "set_id": 1,
        **_build_component_layout(2, "allergy_type_", _CODED),
        **_build_component_layout(3, "allergen_", ("code", "text", "code_system")),
        **_build_component_layout(4, "severity_", _CODED),
        "reaction_raw": 5,
        "reaction_first": lambda: _extract_reactions()[0],
        "reaction_list": lambda: F.array_join(_extract_reactions(), ", "),
        **_build_time_layout(6, "id_dt"),
        "id_dt_ntz": lambda: compact_wall_clock("id_dt_raw", r"\d{8}(?:\d{6})?"),
        "id_dt_date": lambda: leading_date("id_dt_raw"),
        "patient_id_list": lambda: F.col("patient_id_list"),
    },
    "PV1": {
        "set_id": 1,
        "patient_class": 2,
        "loc_point_of_care": (3, 1),
        "_room": (3, 2),
        "loc_room": _extract_room,
        "loc_room_numeric": lambda: F.regexp_substr(
            _extract_room(), F.lit(r"\A\d{1,18}\z")
        ).cast("long"),
        "loc_facility": (3, 4),
        "loc_building": (3, 7),
        "loc_floor": (3, 8),
        "loc_description": (3, 9),
        "admission_type": 4,
        "preadmit_number": 5,
        "prior_point_of_care": (6, 1),
        "prior_room": (6, 2),
        "prior_facility": (6, 4),
        **_build_component_layout(7, "attending_", _DOCTOR),
        **_build_component_layout(8, "referring_", _DOCTOR),
        **_build_component_layout(9, "consulting_", _DOCTOR),
        **_build_component_layout(17, "admitting_", _DOCTOR),
        "hospital_service_code": (10, 1),
        "_service": (10, 2),
        "hospital_service_desc": lambda: F.initcap(trim("_service")),
        "vip_indicator": 16,
        "patient_type": 18,
        "visit_number": (19, 1),
        "visit_assigning_authority": (19, 4),
        **_build_time_layout(44, "admit_dt"),
        **_build_time_layout(45, "discharge_dt"),
    },
    "IN1": {
        "set_id": 1,
        **_build_component_layout(2, "plan_id_", _CODED),
        **_build_component_layout(3, "company_id_", _CODED),
        "company_name": 4,
        **_build_component_layout(5, "company_", _ADDRESS),
        "company_contact_person": 6,
        "company_phone": 7,
        "group_name": 9,
        **_build_component_layout(15, "plan_type_", _CODED),
        **_build_component_layout(16, "insured_", _NAME),
        "insured_relationship": 17,
        **_build_time_layout(18, "insured_dob"),
        **_build_component_layout(19, "insured_", _ADDRESS),
        "assign_benefits": 20,
        "coordination_of_benefits": 21,
        **_build_time_layout(24, "notice_admission_dt"),
    },
    "GT1": {
        "set_id": 1,
        **_build_component_layout(3, "guarantor_", _NAME),
        **_build_component_layout(5, "guarantor_", _ADDRESS),
        "guarantor_phone_home": 6,
        "guarantor_phone_business": 7,
        **_build_time_layout(8, "guarantor_dob"),
        "guarantor_sex": 9,
        "guarantor_relationship": 11,
        "guarantor_ssn": 12,
    },
    "DG1": {
        "set_id": 1,
        "coding_method": 2,
        **_build_component_layout(3, "diagnosis_", _CODED_WITH_SYSTEM),
        "diagnosis_desc": 4,
        **_build_time_layout(5, "diagnosis_dt"),
        "diagnosis_type": 6,
    },
    "ORC": {
        "order_control": 1,
        "placer_order_number": 2,
        "filler_order_number": 3,
        "order_status": 5,
        **_build_time_layout(9, "transaction_dt"),
        **_build_component_layout(12, "ordering_provider_", ("id", "last", "first")),
    },
    "OBR": {
        "set_id": 1,
        "placer_order_number": 2,
        "filler_order_number": 3,
        **_build_component_layout(4, "usi_", _CODED_WITH_SYSTEM),
        "priority": 5,
        **_build_time_layout(7, "observation_dt"),
        "result_status": 25,
    },
    "OBX": {
        "set_id": 1,
        "value_type": 2,
        **_build_component_layout(3, "observation_id_", _CODED_WITH_SYSTEM),
        "observation_value": 5,
        **_build_component_layout(6, "units_", ("code", "text")),
        "reference_range": 7,
        "abnormal_flags": 8,
        "result_status": 11,
        **_build_time_layout(14, "observation_dt"),
    },
    "NTE": {"set_id": 1, "source": 2, "comment": 3},
}


def override_layouts(overrides: Iterable[str]) -> dict[str, Layout]:
    """Return ``LAYOUTS`` with position overrides applied, each given as ``SEGMENT.column=field[.component]``."""
    layouts = dict(LAYOUTS)
    for override in overrides:
        match = re.fullmatch(r"(\w+)\.(\w+)=([1-9]\d*)(?:\.([1-9]\d*))?", override)
        if not match or not isinstance(
            LAYOUTS.get(match[1], {}).get(match[2]), int | tuple
        ):
            raise InputError(
                f"{override!r} does not move an HL7 column, as PV1.vip_indicator=15 does"
            )
        position = (int(match[3]), int(match[4])) if match[4] else int(match[3])
        layouts[match[1]] = {**layouts[match[1]], match[2]: position}
    return layouts


def build_segment_table(
    message_lines: DataFrame, segment_type: str, layout: Layout | None = None
) -> DataFrame:
    """Parse each ``segment_type`` line from ``assign_lines_to_messages`` into a row with its fields as columns.

    Field values are unmodified, and missing ones are ``''``. The last column is ``load_ts``. For a
    non-standard sender or another segment type, pass a custom ``layout`` such as
    ``{**LAYOUTS["GT1"], "guarantor_ssn": 14}``.
    """
    layout = layout or LAYOUTS[segment_type]
    lines = message_lines.filter(F.col("segment_type") == segment_type).withColumn(
        "_items", hl7.fields("line")
    )
    extracted = lines.withColumns(
        {
            name: _extract_value(spec)
            for name, spec in layout.items()
            if not callable(spec)
        }
    )
    output_layout = {
        name: spec for name, spec in layout.items() if not name.startswith("_")
    }
    columns = [
        spec().alias(name) if callable(spec) else name
        for name, spec in output_layout.items()
    ]
    return extracted.select(*MESSAGE_COLUMNS, *columns, "load_ts")


def _extract_value(position: Position) -> Column:
    return (
        hl7.field("_items", position)
        if isinstance(position, int)
        else _extract_component(*position)
    )


@reused
def _extract_component(field: int, component: int) -> Column:
    return hl7.get_component(hl7.components(F.get("_items", field)), component)
