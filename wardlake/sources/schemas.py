"""Explicit schemas for all inputs. Schemas are never inferred, so codes keep their leading zeros."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _numbered_columns(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(1, count + 1))


# The payload columns of the 18 CSV extracts, in file order.
_EXTRACT_LAYOUTS = {
    "allergies": """start_raw stop_raw patient encounter code code_system description allergy_type category
        reaction1 description1 severity1 reaction2 description2 severity2""",
    "careplans": "id start_raw stop_raw patient encounter code description reasoncode reasondescription",
    "claims": f"""id patientid providerid primarypatientinsuranceid secondarypatientinsuranceid departmentid
        patientdepartmentid {_numbered_columns("diagnosis", 8)} referringproviderid appointmentid currentillnessdate
        servicedate supervisingproviderid status1 status2 statusp outstanding1 outstanding2 outstandingp
        lastbilleddate1 lastbilleddate2 lastbilleddatep {_numbered_columns("healthcareclaimtypeid", 2)}""",
    "claims_transactions": f"""id claimid chargeid patientid type amount method fromdate todate placeofservice
        procedurecode {_numbered_columns("modifier", 2)} {_numbered_columns("diagnosisref", 4)} units departmentid notes
        unitamount transferoutid transfertype payments adjustments transfers outstanding appointmentid
        linenote patientinsuranceid feescheduleid providerid supervisingproviderid""",
    "conditions": "start_raw stop_raw patient encounter code description",
    "devices": "start stop patient encounter code description udi",
    "encounters": """id start_raw stop_raw patient organization provider payer encounterclass code description
        base_encounter_cost total_claim_cost payer_coverage reasoncode reasondescription""",
    "imaging_studies": """id date patient encounter series_uid bodysite_code bodysite_description
        modality_code modality_description instance_uid sop_code sop_description procedure_code""",
    "immunizations": "date_raw patient encounter code description base_cost",
    "medications": """start_raw stop_raw patient payer encounter code description base_cost payer_coverage
        dispenses totalcost reasoncode reasondescription""",
    "observations": "date patient encounter category code description value units type",
    "organizations": "id name address city state zip lat lon phone revenue utilization",
    "patients": """id birthdate deathdate ssn drivers passport prefix first_name last_name suffix maiden
        marital race ethnicity gender birthplace address city state county fips zip lat lon
        healthcare_expenses healthcare_coverage income""",
    "payer_transitions": """patient memberid start_date end_date payer secondary_payer plan_ownership
        owner_name""",
    "payers": """id name ownership address city state_headquartered zip phone amount_covered amount_uncovered
        revenue covered_encounters uncovered_encounters covered_medications uncovered_medications
        covered_procedures uncovered_procedures covered_immunizations uncovered_immunizations
        unique_customers qols_avg member_months""",
    "procedures": "start stop patient encounter code description base_cost reasoncode reasondescription",
    "providers": "id organization name gender speciality address city state zip lat lon encounters procedures",
    "supplies": "date patient encounter code description quantity",
}

EXTRACT_COLUMNS = {
    entity: tuple(layout.split()) for entity, layout in _EXTRACT_LAYOUTS.items()
}

# Extracts used to compute the measures.
CLINICAL_EXTRACTS = (
    "patients",
    "encounters",
    "careplans",
    "allergies",
    "medications",
    "conditions",
    "immunizations",
)

# Manually maintained reference tables, as opposed to incremental feeds.
MANUAL_INPUTS = ("patient_xref", "allergen_map")

# Lineage columns identifying an extract row's source. Rows that sort later by these columns are newer.
EXTRACT_LINEAGE = ("src_filename", "src_row_number")

# Type overrides. All other input columns are strings.
_COLUMN_TYPES: dict[str, DataType] = {
    "src_row_number": LongType(),
    "file_row_number": LongType(),
    "load_ts": TimestampNTZType(),
}


def _build_schema(column_names: Iterable[str]) -> StructType:
    return StructType(
        [
            StructField(name, _COLUMN_TYPES.get(name, StringType()))
            for name in column_names
        ]
    )


def extract_schema(entity: str) -> StructType:
    """Return the all-string schema for an extract's payload columns."""
    if entity not in EXTRACT_COLUMNS:
        raise ValueError(
            f"Unknown extract {entity!r}; expected one of {', '.join(EXTRACT_COLUMNS)}"
        )
    return _build_schema(EXTRACT_COLUMNS[entity])


INPUT_SCHEMAS = {
    "csv_lines": _build_schema([*EXTRACT_LINEAGE, "raw_line"]),
    "hl7_lines": _build_schema(["filename", "file_row_number", "line", "load_ts"]),
    "ccda_docs": _build_schema(["file_name", "doc", "load_ts"]),
    **{
        entity: _build_schema([*EXTRACT_COLUMNS[entity], *EXTRACT_LINEAGE])
        for entity in CLINICAL_EXTRACTS
    },
    "patient_xref": _build_schema(
        ["mpi_id", "hl7_patient_id", "csv_patient_id", "ccda_patient_id"]
    ),
    "allergen_map": _build_schema(
        [
            "iuis_code_text",
            "normalized_display",
            "standard_system",
            "standard_code",
            "notes",
        ]
    ),
}
