"""Validate C-CDA documents and extract their identifiers, sections and patient demographics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.reuse import reused
from wardlake.functions.text import clean, first_non_empty, lookup_value, or_else
from wardlake.functions.times import leading_date
from wardlake.operators.frames import unnest
from wardlake.operators.lookup import lookup, semi_join
from wardlake.operators.picks import keep_max_by, keep_min_by
from wardlake.sources.xml import Each, First, Shape, read_xml

DELIVERY_KEY = ("file_name", "load_ts")
DOCUMENT_COLUMNS = (
    *DELIVERY_KEY,
    "status",
    "reason",
    "error",
    "patient_id",
    "document_id",
    "patient_ids_all",
)

# Manifest reason message for each problem code.
_REASONS = {
    "empty": "empty input",
    "malformed": "XML parse failed",
    "wrong_root": "Root element is not ClinicalDocument.",
    "failed": "Document could not be read",
}

_SECTIONS_PATH = ".//structuredBody/component/section"
_PATIENT_ROLE_PATH = ".//recordTarget/patientRole"

_IDENTIFIER = {
    "root": "@root",
    "extension": "@extension",
    "assigning_authority_name": "@assigningAuthorityName",
}
_SECTION_HEADING = {"title": "title", "code": "code/@code"}

# XML path of each demographic field relative to patientRole, in output column order.
_PERSON = {
    "patient_id_root": "id/@root",
    "patient_id_extension": "id/@extension",
    "given_name": "patient/name/given",
    "family_name": "patient/name/family",
    "date_of_birth": "patient/birthTime/@value",
    "gender_code": "patient/administrativeGenderCode/@code",
    "race_code": "patient/raceCode/@code",
    "ethnicity_code": "patient/ethnicGroupCode/@code",
    "language_code": "patient/languageCommunication/languageCode/@code",
    "street_address_line": "addr/streetAddressLine",
    "city": "addr/city",
    "state": "addr/state",
    "postal_code": "addr/postalCode",
    "country": "addr/country",
}


def drop_stale_documents(documents: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Drop documents that are older than the matching file's row in ``loaded``, if there is one."""
    if loaded is None:
        return documents
    existing = semi_join(loaded, documents.select("file_name")).select(
        "file_name", F.col("load_ts").alias("loaded_ts")
    )
    return (
        lookup(documents, existing, ["file_name"])
        .filter("loaded_ts IS NULL OR load_ts >= loaded_ts")
        .drop("loaded_ts")
    )


def get_latest_documents(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each file."""
    return keep_max_by(deliveries, ["file_name"], ["load_ts"])


def get_earliest_documents(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery of each file."""
    return keep_min_by(deliveries, ["file_name"], ["load_ts"])


def get_redelivered_documents(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each file that was delivered more than once."""
    files = deliveries.groupBy("file_name").agg(
        F.max_by("doc", "load_ts").alias("doc"),
        F.max("load_ts").alias("load_ts"),
        F.min("load_ts").alias("first_ts"),
    )
    return files.filter("load_ts > first_ts").drop("first_ts")


def parse_documents(
    docs: DataFrame,
    section_parts: Mapping[str, Shape] | None = None,
    with_person: bool = False,
    all_deliveries: bool = False,
) -> DataFrame:
    """Parse each file's latest delivery into ``DOCUMENT_COLUMNS`` and a ``problem`` code explaining its status.

    With ``all_deliveries``, return every distinct delivery. Deduplication runs after parsing because redeliveries
    are rare, and this avoids sorting or grouping the raw XML.

    ``status`` is ``parsed``, ``rejected`` (blank, malformed or not a clinical document) or ``failed``
    (unreadable for another reason), and ``error`` holds the parser's error message. Only parsed documents have IDs
    and content. A missing patient ID or document ID falls back to the MD5 hash of the document text.

    ``section_parts`` adds a ``sections`` array with each section's title, code and the requested parts.
    ``with_person`` adds the ``person`` struct used by ``extract_demographics``.
    """
    optional_shapes: dict[str, Shape] = {}
    if section_parts is not None:
        optional_shapes["sections"] = Each(
            _SECTIONS_PATH, {**_SECTION_HEADING, **section_parts}
        )
    if with_person:
        optional_shapes["person"] = First(
            _PATIENT_ROLE_PATH, {**_PERSON, "telecoms": Each("telecom", "@value")}
        )
    shape = {
        "id": First("id", _IDENTIFIER),
        "patient_ids": Each(f"{_PATIENT_ROLE_PATH}/id", _IDENTIFIER),
        **optional_shapes,
    }

    digest = F.when(F.col("doc").rlike(r"[^ \t\r\n]"), F.md5("doc")).alias("md5")
    parsed = read_xml(docs.select(*DELIVERY_KEY, digest, "doc"), "doc", shape)
    deduplicated = keep_max_by(
        parsed, DELIVERY_KEY if all_deliveries else ["file_name"], ["load_ts"]
    )
    validated = deduplicated.select(*DELIVERY_KEY, "md5", "doc.*").withColumn(
        "problem", _classify_problem()
    )

    content = {
        "patient_id": _resolve_patient_id(),
        "document_id": first_non_empty(
            "content.id.extension", "content.id.root", "md5"
        ),
        "patient_ids_all": F.col("content.patient_ids"),
        **{name: F.col(f"content.{name}") for name in optional_shapes},
    }
    is_parsed = F.isnull("problem")
    return validated.select(
        *DELIVERY_KEY,
        "problem",
        _derive_status().alias("status"),
        _derive_reason().alias("reason"),
        F.when(F.isnotnull("md5"), F.coalesce("syntax_error", "failure")).alias(
            "error"
        ),
        *(F.when(is_parsed, value).alias(name) for name, value in content.items()),
    )


def validate_documents(docs: DataFrame) -> DataFrame:
    """Return each delivery's ``status`` and a ``strict_status`` that also rejects documents without sections."""
    section_count = F.array_size("sections")
    lacks_sections = section_count == 0
    return parse_documents(docs, section_parts={}, all_deliveries=True).select(
        *DELIVERY_KEY,
        F.when(lacks_sections, "no_sections")
        .otherwise(F.col("problem"))
        .alias("problem"),
        "status",
        F.when(lacks_sections, "rejected")
        .otherwise(F.col("status"))
        .alias("strict_status"),
        section_count.alias("section_count"),
    )


def explode_sections(docs: DataFrame, parts: Mapping[str, Shape]) -> DataFrame:
    """Return one row per top-level section of each valid document: ``file_name, section_number, section``."""
    sections = unnest(
        parse_documents(docs, parts), "sections", "section", "section_number"
    )
    return sections.select("file_name", "section_number", "section")


def list_sections(docs: DataFrame) -> DataFrame:
    """Return the title, code and entry count of every section."""
    parts = {"code_system": "code/@codeSystem", "entries": Each("entry", "@typeCode")}
    return explode_sections(docs, parts).select(
        "file_name",
        "section_number",
        *(
            or_else(f"section.{name}", "").alias(name)
            for name in ("title", "code", "code_system")
        ),
        F.array_size("section.entries").alias("entry_count"),
    )


def extract_demographics(documents: DataFrame) -> DataFrame:
    """Return the patient demographics of each parsed document, followed by ``load_ts``.

    The ID is the first one listed in the document, which may differ from the resolved ``patient_id``.
    """
    columns = {name: clean(f"person.{name}") for name in _PERSON}
    columns["date_of_birth"] = leading_date(columns["date_of_birth"])
    columns |= {"phone": _extract_telecom("tel:"), "email": _extract_telecom("mailto:")}
    return documents.filter(F.col("status") == "parsed").select(
        "file_name", *(value.alias(name) for name, value in columns.items()), "load_ts"
    )


@reused
def _classify_problem() -> Column:
    return (
        F.when(F.isnull("md5"), "empty")
        .when(F.isnotnull("failure"), "failed")
        .when(F.isnotnull("syntax_error"), "malformed")
        .when(~F.col("root_name").endswith("ClinicalDocument"), "wrong_root")
    )


@reused
def _derive_status() -> Column:
    return (
        F.when(F.isnull("problem"), "parsed")
        .when(F.col("problem") == "failed", "failed")
        .otherwise("rejected")
    )


@reused
def _derive_reason() -> Column:
    return or_else(lookup_value("problem", _REASONS), "OK")


@reused
def _resolve_patient_id() -> Column:
    """Prefer the first extension with an assigning authority, then the first extension, first root or MD5 hash."""
    ids = F.col("content.patient_ids")
    with_extension = F.filter(ids, lambda identifier: identifier["extension"] != "")
    with_authority = F.filter(
        with_extension, lambda identifier: identifier["assigning_authority_name"] != ""
    )
    fallback = first_non_empty(F.get(ids, 0)["root"], "md5")
    return F.coalesce(
        F.get(with_authority, 0)["extension"],
        F.get(with_extension, 0)["extension"],
        fallback,
    )


@reused
def _extract_telecom(scheme: str) -> Column:
    address = F.get(
        F.filter("person.telecoms", lambda value: value.startswith(scheme)), 0
    )
    return clean(F.substr(address, F.lit(len(scheme) + 1)))
