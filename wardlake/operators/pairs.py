"""Many-to-many joins that distribute work evenly, however many pairs a single key produces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import repartition_by, union_by_name
from wardlake.operators.lookup import lookup, drop_null_keys
from wardlake.sources.scratch import Scratch

ROWS_PER_SLICE = 500


def skew_join(
    rows: DataFrame,
    other_rows: DataFrame,
    keys: Sequence[str],
    scratch: Scratch,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left ``lookup`` where keys may be skewed on both sides. Both inputs are read more than once.

    Spark detects skew from a join's input bytes, so it misses keys with few rows but very high fan-out. Such keys
    are salted: each side's rows are hashed into slices, and every pair of slices gets its own join key.
    """
    keys, sides = list(keys), {"_slice": rows, "_other_slice": other_rows}
    tagged_keys_df = union_by_name(
        *(
            drop_null_keys(side, keys).select(*keys, F.lit(1).alias(name))
            for name, side in sides.items()
        )
    )
    slice_counts_df = tagged_keys_df.groupBy(*keys).agg(
        *(F.ceil(F.count(name) / ROWS_PER_SLICE).alias(name) for name in sides)
    )
    skewed_keys_df = scratch.hold(slice_counts_df.filter("_slice * _other_slice > 1"))
    if skewed_keys_df.isEmpty():
        return lookup(rows, other_rows, keys, how)

    def salt_side(salt_col: str, other_salt_col: str) -> DataFrame:
        salted_df = (
            sides[salt_col]
            .join(skewed_keys_df, keys)
            .withColumn(
                salt_col, F.pmod(F.xxhash64(*sides[salt_col].columns), salt_col)
            )
        )
        return repartition_by(
            salted_df.withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            ),
            salted_keys,
        )

    salted_keys = [*keys, *sides]
    unskewed_df = lookup(
        *(side.join(skewed_keys_df, keys, "left_anti") for side in sides.values()),
        keys,
        how
    )
    joined_df = unskewed_df.unionByName(
        salt_side(*sides).join(salt_side(*reversed(sides)), salted_keys).drop(*sides)
    )
    return joined_df.select(*rows.columns, *other_rows.drop(*keys).columns)
