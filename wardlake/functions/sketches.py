"""Mergeable approximate distinct counts using HyperLogLog sketches with a fixed precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets take at most 16 KB and give a standard error of 0.8%.
_LOG2_BUCKETS = 14


def build_distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a sketch."""
    return F.hll_sketch_agg(column, _LOG2_BUCKETS)


def merge_sketches(column: str) -> Column:
    """Aggregate sketches into their union."""
    return F.hll_union_agg(column)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch."""
    return F.hll_sketch_estimate(sketch)
