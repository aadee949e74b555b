"""Medication error detection: allergy conflicts, contraindications and cancelled orders.

Each detector returns ``ERROR_COLUMNS`` and a ``copies`` duplicate count (see ``operators.copies``). Error IDs
exclude the timestamp, so recurrences of an error share one ID. Inputs are the ``silver.clinical_terms`` tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import ColumnOrName, clean, clean_columns, or_else, trim
from wardlake.functions.times import hl7_wall_clock, wall_seconds
from wardlake.operators.copies import count_copies, join_counted, multiply_copies
from wardlake.operators.lookup import drop_null_keys
from wardlake.operators.pairs import skew_join
from wardlake.operators.picks import keep_min_by, nulls_last
from wardlake.operators.substrings import join_on_substring
from wardlake.silver.orders import CANCELLED_STATUSES, ORDER_KEY
from wardlake.sources.scratch import Scratch

ERROR_COLUMNS = (
    "error_id",
    "patient_key",
    "incident_datetime",
    "error_type",
    "error_rule_code",
    "severity",
    "reaction",
    "ordering_provider_id",
    "condition_code",
    "source_system",
)

RULE_COLUMNS = ("rule_id", "drug_text_or_code", "contra_dx_code")

# Initial rules for a new warehouse. Each pairs an RxNorm drug with a SNOMED diagnosis that contraindicates it.
SEED_RULES = (
    ("CONTRA_RULE_001", "314076", "314529007"),
    ("CONTRA_RULE_002", "106892", "73595000"),
    ("CONTRA_RULE_003", "310798", "160903007"),
)


def create_seed_rules(spark: SparkSession) -> DataFrame:
    """Return ``SEED_RULES`` as a DataFrame with ``RULE_COLUMNS``."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in SEED_RULES))
    return spark.range(1, numPartitions=1).select(F.inline(rules)).toDF(*RULE_COLUMNS)


def get_latest_prescriptions(medications: DataFrame) -> DataFrame:
    """Return the latest prescription per patient and ``medication``.

    Detection only needs these rows. See ``expand_to_all_incidents`` for the full history.
    """
    latest = medications.groupBy("patient_key", F.col("term").alias("medication")).agg(
        F.max("start_dt").alias("incident_datetime")
    )
    return latest.withColumn("copies", F.lit(1))


def expand_to_all_incidents(
    errors: DataFrame, medications: DataFrame, scratch: Scratch
) -> DataFrame:
    """Expand errors found in ``get_latest_prescriptions`` to all prescriptions for that patient and medication."""
    join_keys = ["patient_key", "medication"]
    prescription_counts = count_copies(
        medications.select("patient_key", "term", "start_dt").toDF(
            *join_keys, "incident_datetime"
        ),
        "times",
    )
    incidents = skew_join(
        errors.drop("incident_datetime"), prescription_counts, join_keys, scratch
    )
    return multiply_copies(incidents, "times").select(*ERROR_COLUMNS, "copies")


def detect_allergy_conflicts(
    prescriptions: DataFrame, allergies: DataFrame
) -> DataFrame:
    """Find prescriptions whose text contains one of the patient's allergens, ignoring case and allergy date.

    Candidates are limited to the same patient's allergens whose rarest substring appears in the text.
    """
    allergens = allergies.select(
        "patient_key",
        F.upper("term").alias("allergen"),
        F.lower("term").alias("noted_as"),
        "reaction",
        "severity",
    )
    uppercased = prescriptions.withColumn("capitals", F.upper("medication"))
    allergen_matches = join_on_substring(
        uppercased, "capitals", allergens, "allergen", ["patient_key"]
    )
    return _select_error_columns(
        join_counted(allergen_matches, allergens, ["patient_key", "allergen"]),
        "medication",
        error_id=_hash_columns(
            "patient_key", "capitals", "noted_as", "reaction", "severity"
        ),
        error_type=F.lit("MEDICATION"),
        error_rule_code=F.lit("DRUG_ALLERGY_CONFLICT"),
        source_system=F.lit("UNIFIED"),
    )


def detect_contraindications(
    prescriptions: DataFrame, diagnoses: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find prescriptions whose text contains a rule's drug and whose patient has the rule's diagnosis."""
    keyed_rules = rules.select(
        *RULE_COLUMNS, F.upper("contra_dx_code").alias("diagnosis")
    )
    matching_diagnoses = diagnoses.select(
        "patient_key",
        F.upper("term").alias("diagnosis"),
        F.col("term").alias("condition_code"),
    ).join(keyed_rules, "diagnosis", "left_semi")
    drug_matches = join_on_substring(
        prescriptions, "medication", rules, "drug_text_or_code"
    )
    matches_with_rules = join_counted(drug_matches, keyed_rules, ["drug_text_or_code"])
    return _select_error_columns(
        join_counted(
            matches_with_rules, matching_diagnoses, ["patient_key", "diagnosis"]
        ),
        "medication",
        error_id=_hash_columns(
            "patient_key", F.upper("medication"), "contra_dx_code", F.lit("CONTRA")
        ),
        error_type=F.lit("MEDICATION"),
        error_rule_code=F.col("rule_id"),
        source_system=F.lit("UNIFIED"),
    )


def extract_order_controls(hl7_orc: DataFrame) -> DataFrame:
    """Extract the order key, ``ordering_provider_id`` and ``ordered_at`` from each ORC segment."""
    ordered_at = hl7_wall_clock("transaction_dt_raw").alias("ordered_at")
    return hl7_orc.select(*clean_columns(ORDER_KEY, "ordering_provider_id"), ordered_at)


def select_candidate_controls(controls: DataFrame) -> DataFrame:
    """Reduce ``extract_order_controls`` output to the two rows per order that ``get_latest_errors`` could select.

    A cancellation with its own timestamp uses the lowest provider ID. One without uses the latest control.
    """
    control = F.struct("ordering_provider_id", "ordered_at")
    by_provider = F.struct(*nulls_last("ordering_provider_id", "ordered_at"))
    by_time = F.struct(*nulls_last(-wall_seconds("ordered_at"), "ordering_provider_id"))
    candidates = F.array(
        F.min_by(control, by_provider), F.min_by(control, by_time)
    ).alias("deciding")
    return (
        drop_null_keys(controls, [ORDER_KEY])
        .groupBy(ORDER_KEY)
        .agg(candidates)
        .select(ORDER_KEY, F.inline("deciding"))
    )


def detect_cancelled_orders(
    hl7_obr: DataFrame, controls: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return cancelled OBR requests as errors, left-joined on the order key to ``controls`` from any message."""
    cancelled = hl7_obr.filter(trim("result_status").isin(*CANCELLED_STATUSES)).select(
        *clean_columns(ORDER_KEY),
        F.md5(or_else(clean("patient_id"), "")).alias("patient_key"),
        hl7_wall_clock("observation_dt_raw").alias("observed_at"),
    )
    joined = skew_join(
        count_copies(cancelled),
        count_copies(controls, "controls"),
        [ORDER_KEY],
        scratch,
        "left",
    )
    return _select_error_columns(
        multiply_copies(joined, "controls"),
        error_id=_hash_columns(ORDER_KEY, F.lit("CANCELLED")),
        incident_datetime=F.coalesce("observed_at", "ordered_at"),
        error_type=F.lit("PROCEDURE"),
        error_rule_code=F.lit("ORDER_CANCELLED"),
        source_system=F.lit("HL7"),
    )


def get_latest_errors(errors: DataFrame) -> DataFrame:
    """Deduplicate by ``error_id``, keeping the latest incident. Null timestamps sort last."""
    tiebreakers = (
        "patient_key",
        "error_rule_code",
        "severity",
        "reaction",
        "ordering_provider_id",
        "condition_code",
    )
    sort_keys = nulls_last(-wall_seconds("incident_datetime"), *tiebreakers)
    return keep_min_by(errors.select(*ERROR_COLUMNS), ["error_id"], sort_keys)


def _hash_columns(*columns: ColumnOrName) -> Column:
    return F.md5(F.concat_ws("", *columns))


def _select_error_columns(
    df: DataFrame, *extra_columns: str, **overrides: Column
) -> DataFrame:
    """Select ``ERROR_COLUMNS``, ``copies`` and ``extra_columns``.

    ``overrides`` take precedence over existing columns. Missing error columns default to null.
    """
    null_defaults = {
        name: F.lit(None).cast("string")
        for name in ERROR_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(null_defaults | overrides).select(
        *ERROR_COLUMNS, "copies", *extra_columns
    )
