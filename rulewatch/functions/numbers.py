"""Arithmetic on counts and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums and differences of percentages closer to zero than this are floating-point noise.
EPSILON = 1e-9


def is_finite(value: Column) -> Column:
    """Check that ``value`` is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that they are not flagged as spikes."""
    return F.when(is_finite(value), value)


def read_percent(value: Column) -> Column:
    """Cast a reported percentage of any type to a finite double. Invalid values such as ``NA`` become null."""
    return finite_or_null(value.try_cast("double"))


def to_decimal(count: Column) -> Column:
    """Cast a count to decimal so that sums and products stay exact beyond 64 bits."""
    return count.cast("decimal(19, 0)")


def exact_sum(count: Column) -> Column:
    """Sum up to four trillion 64-bit counts without overflow, returning a decimal.

    Row-by-row decimal addition is slow, so each count is split into three 21-bit parts. These are
    summed as integers, each with 42 bits of headroom, and recombined once per group.
    """
    bits = 21
    low, middle = (
        F.shiftright(count, shift).bitwiseAND(2**bits - 1) for shift in (0, bits)
    )
    high = F.shiftright(count, 2 * bits)
    return (
        (to_decimal(F.sum(high)) * 2**bits + F.sum(middle)) * 2**bits + F.sum(low)
    ).cast("decimal(32, 0)")


def percent_of(part: Column, total: Column) -> Column:
    return F.try_divide(part * 100.0, total)


def diff_from_baseline(value: Column, baseline: Column) -> Column:
    """Subtract the baseline from ``value``. A null baseline counts as 0, so a new rule can spike on its first run."""
    return value - F.coalesce(baseline, F.lit(0))


def abs_exceeds(diff: Column, threshold: float) -> Column:
    """Check whether the absolute difference is strictly greater than the threshold."""
    return F.abs(diff) > threshold


def snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """Round an integer ratio to two decimals, ties away from zero. Return null unless the denominator is positive.

    A double cannot represent a tie such as 41/40 exactly, and decimal division rounds its result. The
    ratio is therefore first truncated exactly to three decimals, which is all that rounding needs.
    """
    scaled_numerator = numerator.cast("decimal(38, 0)") * 1000
    divisor = F.when(denominator > 0, denominator)
    return F.round(
        (scaled_numerator - scaled_numerator % divisor) / divisor / 1000, 2
    ).cast("double")
