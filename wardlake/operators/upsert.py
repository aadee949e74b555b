"""Upsert changed rows into a keyed table."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.times import wall_clock_literal

AUDIT_COLUMNS = ("created_at", "updated_at", "last_action")


def with_insert_audit_columns(df: DataFrame, processed_at: datetime) -> DataFrame:
    """Add audit columns that mark every row as newly inserted."""
    audit_ts = wall_clock_literal(processed_at)
    return df.withColumns(
        {
            "created_at": audit_ts,
            "updated_at": audit_ts,
            "last_action": F.lit("inserted"),
        }
    )


def upsert(
    target_df: DataFrame | None,
    updates_df: DataFrame,
    keys: Sequence[str],
    processed_at: datetime,
    keep_known: Collection[str] = (),
) -> DataFrame:
    """Return the target table with matched rows updated, new rows inserted and all other rows retained.

    Both sides must have unique, non-null keys; ``target_df`` is None on the initial load. An update
    overwrites every column, except that nulls do not overwrite existing values in ``keep_known`` columns.
    Matched rows keep ``created_at`` and get a new ``updated_at``. ``last_action`` records this merge's outcome
    for each row: ``inserted``, ``updated`` or ``kept``.
    """
    if target_df is None:
        return with_insert_audit_columns(updates_df, processed_at)

    is_new = F.col("old.created_at").isNull()
    has_update = F.col("new.created_at").isNotNull()

    def merge_column(name: str) -> Column:
        new = F.col(f"new.{name}")
        old = F.col(f"old.{name}")
        value = (
            F.coalesce(new, old)
            if name in keep_known
            else F.when(has_update, new).otherwise(old)
        )
        return value.alias(name)

    joined_df = target_df.alias("old").join(
        with_insert_audit_columns(updates_df, processed_at).alias("new"),
        list(keys),
        "full",
    )
    return joined_df.select(
        *(name if name in keys else merge_column(name) for name in updates_df.columns),
        F.coalesce("old.created_at", "new.created_at").alias("created_at"),
        merge_column("updated_at"),
        F.when(is_new, "inserted")
        .when(has_update, "updated")
        .otherwise("kept")
        .alias("last_action"),
    )
