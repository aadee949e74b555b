"""Data quality checks on extract records: missing ids, unparseable values, referential integrity and duplicates."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import STRICT_DECIMAL_PATTERN
from wardlake.functions.text import clean
from wardlake.functions.times import csv_wall_clock
from wardlake.operators.copies import count_copies
from wardlake.operators.frames import union_by_name
from wardlake.operators.lookup import lookup
from wardlake.sources.schemas import EXTRACT_COLUMNS, EXTRACT_LINEAGE

QUALITY_FLAGS = (
    "missing_id",
    "unreadable_time",
    "unreadable_number",
    "unknown_patient",
    "unknown_encounter",
    "duplicate",
)

# Date/time and numeric columns, identified by suffix or exact name.
_TIME_COLUMN_SUFFIXES = ("birthdate", "deathdate", "_raw")
_NUMERIC_COLUMN_SUFFIXES = ("cost", "coverage", "expenses")
_NUMERIC_COLUMNS = ("lat", "lon", "income", "dispenses")

# Maps each foreign key column to the entity whose id it references.
_FOREIGN_KEYS = {"patient": "patients", "encounter": "encounters"}


def check_values(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per record with its ``entity``, cleaned ``field_values``, ``copies`` and row-level flags."""
    return union_by_name(
        *(
            _check_entity_values(entity, count_copies(df))
            for entity, df in extracts.items()
        )
    )


def validate_records(checked: DataFrame) -> DataFrame:
    """Add the remaining ``QUALITY_FLAGS`` and ``accepted`` to the ``check_values`` output, which is read repeatedly.

    A foreign key may reference any record, including a flagged or later one. Among records with identical values,
    all but the latest are duplicates. A record that was merely loaded twice is not flagged as a duplicate.
    """
    lineage = F.struct(*EXTRACT_LINEAGE)
    latest_lineage = checked.groupBy("entity", "digest").agg(
        F.max(lineage).alias("newest")
    )
    records = lookup(checked, latest_lineage, ["entity", "digest"]).withColumn(
        "duplicate", lineage < F.col("newest")
    )
    for column, entity in _FOREIGN_KEYS.items():
        parent_ids = checked.filter(F.col("entity") == entity).select(
            F.col("id").alias(column), F.lit(True).alias("known")
        )
        is_orphan = F.isnotnull(column) & F.isnull("known")
        records = (
            lookup(records, parent_ids.distinct(), [column])
            .withColumn(f"unknown_{column}", is_orphan)
            .drop("known")
        )
    is_accepted = ~_any_true(map(F.col, QUALITY_FLAGS))
    return records.select(
        "entity",
        *EXTRACT_LINEAGE,
        "copies",
        *QUALITY_FLAGS,
        is_accepted.alias("accepted"),
        "field_values",
    )


def build_quality_report(validated: DataFrame) -> DataFrame:
    """Count total ``records`` and ``failures`` for each entity and quality flag."""
    counts = validated.groupBy("entity").agg(
        F.count("*").alias("records"), *(F.count_if(f).alias(f) for f in QUALITY_FLAGS)
    )
    return counts.unpivot(
        ["entity", "records"], list(QUALITY_FLAGS), "flag", "failures"
    )


def _check_entity_values(entity: str, records: DataFrame) -> DataFrame:
    columns = EXTRACT_COLUMNS[entity]
    time_columns = [name for name in columns if name.endswith(_TIME_COLUMN_SUFFIXES)]
    numeric_columns = [
        name
        for name in columns
        if name.endswith(_NUMERIC_COLUMN_SUFFIXES) or name in _NUMERIC_COLUMNS
    ]
    values = F.array(*map(clean, columns))
    return records.select(
        F.lit(entity).alias("entity"),
        *EXTRACT_LINEAGE,
        "copies",
        values.alias("field_values"),
        F.unhex(F.sha2(F.to_json(values), 256)).alias("digest"),
        *(
            clean(name).alias(name)
            for name in ("id", *_FOREIGN_KEYS)
            if name in columns
        ),
        _any_true(
            clean(name).isNull() for name in ("id", "patient") if name in columns
        ).alias("missing_id"),
        _any_true(
            clean(name).isNotNull() & csv_wall_clock(name).isNull()
            for name in time_columns
        ).alias("unreadable_time"),
        _any_true(
            ~clean(name).rlike(STRICT_DECIMAL_PATTERN) for name in numeric_columns
        ).alias("unreadable_number"),
    )


def _any_true(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, treating null as false."""
    return reduce(or_, conditions, F.lit(False)).eqNullSafe(True)
