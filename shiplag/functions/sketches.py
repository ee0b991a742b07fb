"""Approximate distinct counts using HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored and merged."""
    return F.hll_sketch_agg(value, REGISTER_BITS)


def approx_distinct(value: Column | str) -> Column:
    """Estimate the number of distinct non-null values in a group."""
    return F.hll_sketch_estimate(distinct_sketch(value))


def estimate_distinct_from_sketches(sketch: Column | str) -> Column:
    """Merge a group's sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
