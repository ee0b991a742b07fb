"""Rounding, conditional aggregates and deterministic pseudorandom numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance for floating-point differences caused by summation order.
SUM_TOLERANCE = 1e-12


def round_half_away(value: Column, places: int) -> Column:
    """Round a double with ties away from zero: 0.125 becomes 0.13."""
    scale = 10.0**places
    return F.round(value * scale) / scale


def round_half_even(value: Column, places: int) -> Column:
    """Round a double with ties to even (banker's rounding): 0.125 becomes 0.12."""
    scale = 10.0**places
    # Adding zero turns -0.0 into 0.0.
    return F.rint(value * scale) / scale + 0.0


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0. Unlike ``fillna``, this preserves NaN."""
    return F.coalesce(value, F.lit(0))


def sums_are_close(left: Column, right: Column) -> Column:
    """Check whether two sums are equal within the relative tolerance ``SUM_TOLERANCE``."""
    return F.abs(left - right) <= F.abs(left) * SUM_TOLERANCE


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over rows matching the condition, counting all other rows as 0."""
    return F.sum(F.when(condition, value).otherwise(0))


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``sum(numerator) / sum(denominator)``, or null if the divisor is 0."""
    return F.try_divide(F.sum(numerator), F.sum(denominator))


def mean_of_ratios(numerator: Column | str, denominator: Column | str) -> Column:
    """Average the per-row ratios, ignoring rows with a zero denominator."""
    return F.avg(F.try_divide(numerator, denominator))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values."""
    return ratio_of_sums(value * weight, F.when(value.isNotNull(), weight))


def percent_where(condition: Column) -> Column:
    """Return the percentage of a group's rows that match the condition."""
    return F.try_divide(F.count_if(condition) * 100.0, F.count("*"))


def uniform_draw(key_col: str, seed: int) -> Column:
    """Hash the key and seed to a deterministic, uniformly distributed number in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key_col))
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)
