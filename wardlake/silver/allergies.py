"""Conform, normalize and deduplicate allergies from all feeds to one row per patient, code, time and feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import (
    clean,
    clean_columns,
    first_clean,
    label_by_pattern,
    or_else,
)
from wardlake.functions.times import compact_wall_clock, csv_wall_clock
from wardlake.operators.frames import conform_columns, union_by_name
from wardlake.operators.lookup import lookup
from wardlake.operators.picks import keep_min_by, nulls_last
from wardlake.silver.identity import with_master_id

EVENT_COLUMNS = (
    "patient_id",
    "patient_source_id",
    "event_dt",
    "code",
    "code_system",
    "display_raw",
    "category_raw",
    "severity_raw",
    "reaction_text",
    "source_system",
)
ALLERGY_KEY = ("mpi_id", "code", "event_dt", "source_system")

# Columns read from the CSV extract, in addition to the configurable severity column.
_CSV_COLUMNS = (
    "patient",
    "start_raw",
    "code",
    "code_system",
    "description",
    "allergy_type",
    "category",
)

# IUIS allergen family names, keyed by allergen group and by standard label.
ALLERGEN_GROUPS = {
    "house dust mite": ("Der f", "Der p"),
    "peanut": ("Ara h",),
    "animal dander": ("Can f", "Fel d"),
    "tree nut": ("Jug r", "Che a"),
    "mold": ("Pen n",),
}
ALLERGEN_LABELS = {
    "House dust mite (organism)": ("Der f", "Der p"),
    "Peanut (substance)": ("Ara h",),
    "Animal dander (substance)": ("Can f",),
    "Tree nut (substance)": ("Jug r", "Che a"),
    "Mold (organism)": ("Pen n",),
}
DEFAULT_ALLERGEN_LABEL = "Allergy to substance (finding)"

# Regex patterns that map raw category and severity values to standard labels.
CATEGORY_PATTERNS = {"medication": "medic|drug", "food": "food", "environment": "env"}
SEVERITY_PATTERNS = {"SEVERE": r"\Asev", "MODERATE": r"\Amod", "MILD": r"\Amild"}


def strip_semantic_tags(display: Column) -> Column:
    """Remove the SNOMED semantic tags that feeds append to a name, as in ``Peanut (substance)``."""
    return F.regexp_replace(
        display, r"(?i)\s*\((?:substance|organism|finding)\)\s*", ""
    )


def conform_allergies(
    hl7_al1: DataFrame,
    csv_allergies: DataFrame,
    ccda_allergies: DataFrame,
    master_ids: DataFrame,
    csv_severity_column: str = "severity",
) -> DataFrame:
    """Return one row per allergy record with its master patient ID, keeping the source vocabulary.

    Patients missing from the master index get a feed-specific fallback ID. Columns missing from the CSV extract
    are filled with null. That usually includes ``severity``, since the extract records severity per reaction;
    set ``csv_severity_column="severity1"`` to use the first reaction's severity.
    """
    column_map = {name: name for name in _CSV_COLUMNS} | {
        "severity": csv_severity_column
    }
    events = union_by_name(
        _from_hl7(hl7_al1),
        _from_csv(conform_columns(csv_allergies, column_map)),
        _from_ccda(ccda_allergies),
    )
    fallback_id = _fallback_mpi_id(F.col("source_system"), F.col("patient_id"))
    return with_master_id(events, master_ids).select(
        F.coalesce("mpi_id", fallback_id).alias("mpi_id"), *EVENT_COLUMNS
    )


def candidate_fallback_ids(patient_id: Column) -> Column:
    """Return each feed's fallback ID for a patient missing from the master index, including the original ID."""
    return F.array(
        *(_fallback_mpi_id(F.lit(feed), patient_id) for feed in ("HL7", "CSV", "CCDA"))
    )


def patient_id_from_fallback(mpi_id: Column) -> Column:
    """Extract the source patient ID from a fallback ID, or return null for an unknown-patient placeholder."""
    return F.when(
        ~mpi_id.isin("MPI-UNKNOWN", "MPI-CCDA-UNKNOWN"),
        F.regexp_replace(mpi_id, r"\AMPI-(?:HL7|CSV)-", ""),
    )


def normalize(events: DataFrame, full_match: bool = True) -> DataFrame:
    """Map HL7 and CSV events to the standard vocabulary. C-CDA events keep their original display text.

    With ``full_match=False``, an allergen name can match anywhere in the display text.
    """
    is_ccda = F.col("source_system") == "CCDA"
    display = strip_semantic_tags(F.lower("display_raw"))
    group = label_by_pattern(
        "display_raw", _build_family_patterns(ALLERGEN_GROUPS), full_match
    )
    category = label_by_pattern("category_raw", CATEGORY_PATTERNS, whole=False)
    normalized_columns = {
        "standard_display": F.when(is_ccda, F.col("display_raw")).otherwise(display),
        "display_group": F.when(is_ccda, or_else("code_system", "SUBSTANCE")).otherwise(
            F.coalesce(group, display)
        ),
        "category": F.when(is_ccda, "UNKNOWN").otherwise(
            F.coalesce(category, "category_raw", F.lit("unknown"))
        ),
        "severity": or_else(
            label_by_pattern("severity_raw", SEVERITY_PATTERNS, whole=False), "UNKNOWN"
        ),
    }
    return events.select(
        *ALLERGY_KEY,
        *(expr.alias(name) for name, expr in normalized_columns.items()),
        "reaction_text",
        "patient_source_id",
        "patient_id",
        "code_system",
    )


def deduplicate(normalized_df: DataFrame) -> DataFrame:
    """Keep the first row per ``ALLERGY_KEY``, ordered by the remaining columns so the result is deterministic."""
    tiebreak_columns = [
        name for name in normalized_df.columns if name not in ALLERGY_KEY
    ]
    return keep_min_by(normalized_df, ALLERGY_KEY, nulls_last(*tiebreak_columns))


def standardize_allergens(hl7_al1: DataFrame, allergen_map: DataFrame) -> DataFrame:
    """Label each HL7 allergen from the lookup table, falling back to its family label and then the default."""
    labels = allergen_map.groupBy(F.lower(clean("iuis_code_text")).alias("name")).agg(
        F.min(clean("normalized_display")).alias("listed_label")
    )
    allergens = hl7_al1.select(
        "filename",
        "file_row_number",
        "message_id",
        "patient_id",
        *clean_columns(iuis_code_text="allergen_code"),
    )
    family_label = label_by_pattern(
        "iuis_code_text", _build_family_patterns(ALLERGEN_LABELS)
    )
    label = F.coalesce("listed_label", family_label, F.lit(DEFAULT_ALLERGEN_LABEL))
    joined_df = lookup(
        allergens.withColumn("name", F.lower("iuis_code_text")), labels, ["name"]
    )
    return joined_df.select(*allergens.columns, label.alias("normalized_display"))


def _build_family_patterns(families: Mapping[str, tuple[str, ...]]) -> dict[str, str]:
    """Build a regex per label matching a family name and one digit, with optional spaces: ``Der f 2``, ``Derf2``."""
    return {
        label: "|".join(rf"{name} \d".replace(" ", " ?") for name in names)
        for label, names in families.items()
    }


def _fallback_mpi_id(feed: Column, patient_id: Column) -> Column:
    prefixed_id = F.concat(F.lit("MPI-"), feed, F.lit("-"), patient_id)
    return (
        F.when(feed == "HL7", or_else(prefixed_id, "MPI-UNKNOWN"))
        .when(feed == "CSV", prefixed_id)
        .otherwise(or_else(patient_id, "MPI-CCDA-UNKNOWN"))
    )


def _from_hl7(al1: DataFrame) -> DataFrame:
    return al1.select(
        *clean_columns("patient_id", patient_source_id="patient_id"),
        F.col("id_dt_ntz").alias("event_dt"),
        *clean_columns(
            code="allergen_code",
            code_system="allergen_code_system",
            severity_raw="severity_desc",
        ),
        first_clean("allergen_text", "allergen_code").alias("display_raw"),
        F.lower(clean("allergy_type_desc")).alias("category_raw"),
        first_clean("reaction_first", "reaction_raw").alias("reaction_text"),
        F.lit("HL7").alias("source_system"),
    )


def _from_csv(allergies: DataFrame) -> DataFrame:
    fallback_ts = compact_wall_clock(
        F.regexp_replace("start_raw", r"\D", ""), r"\d{14}\z"
    )
    return allergies.select(
        *clean_columns(patient_id="patient", patient_source_id="patient"),
        F.coalesce(csv_wall_clock("start_raw"), fallback_ts).alias("event_dt"),
        *clean_columns(
            "code", "code_system", display_raw="description", severity_raw="severity"
        ),
        F.lower(first_clean("allergy_type", "category")).alias("category_raw"),
        F.lit("CSV").alias("source_system"),
    )


def _from_ccda(allergies: DataFrame) -> DataFrame:
    return allergies.select(
        *clean_columns("patient_id", patient_source_id="document_id"),
        F.col("start_iso").alias("event_dt"),
        *clean_columns(
            code="substance_code",
            code_system="substance_code_system",
            display_raw="substance_desc",
        ),
        F.lit("CCDA").alias("source_system"),
    )
