"""Column expressions and DataFrame transformations shared by the operators. None of them run Python on executors."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_BYTES = 16 * 2**20
_NUM_SALTS = 64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_source_attributes(
    docs: DataFrame, attributes: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Left join ``attributes``, which must have one row per ``source`` in ``docs``, including null.

    Uses a broadcast join if the estimated size of ``attributes`` is at most ``broadcast_bytes``. Otherwise the join is
    salted to spread skewed sources across many tasks.
    """
    join_key, struct_col, salt_col = (
        f"{prefix}_{uuid4().hex}" for prefix in ("source", "facts", "salt")
    )
    lookup_df = attributes.select(
        F.col("source").alias(join_key),
        F.struct(*attributes.drop("source").columns).alias(struct_col),
    )
    row_bytes = F.zeroifnull(F.octet_length("source")) + 8 * (
        len(attributes.columns) + 2
    )
    same_source = F.col("source").eqNullSafe(F.col(join_key))
    if (attributes.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        joined_df = docs.join(F.broadcast(lookup_df), same_source, "left")
    else:
        salted_df = lookup_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        joined_df = docs.join(
            salted_df,
            same_source
            & (F.pmod(F.hash("doc_id"), F.lit(_NUM_SALTS)) == F.col(salt_col)),
            "left",
        )
    return with_struct_fields(joined_df, F.col(struct_col)).drop(
        join_key, struct_col, salt_col
    )


def bounded_sample(df: DataFrame, sample_hash: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest 64-bit ``sample_hash``. Nearly all others are filtered out before sorting."""
    fraction = (2 * size + 100) / max(df.count(), 1)
    candidates_df = df.filter(sample_hash.cast("double") <= (fraction - 0.5) * 2.0**64)
    return candidates_df.orderBy(sample_hash).limit(size)
