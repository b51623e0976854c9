"""Numeric predicates, rounding and number formatting for reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles with one JVM call instead of one per element."""
    return F.expr("array(" + ", ".join(f"{float(value)!r}D" for value in values) + ")")


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above every other number."""
    return F.abs(value) < float("inf")


def round_half_even(value: Column, places: int = 4) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, then scale back."""
    scale = 10.0**places
    return F.rint(value * scale) / scale


def format_decimal(value: Column, places: int) -> Column:
    """Format with exactly `places` decimals, rounding the stored value to nearest with exact ties to even."""
    # The JVM formatter treats half a unit in the last decimal place as an exact tie, but as a double it is not.
    half_unit = float(f"5e-{places + 1}")
    adjusted = F.when(
        F.abs(value) == half_unit, F.signum(value) * round(half_unit, places)
    ).otherwise(value)
    return F.call_function("format_number", adjusted, F.lit("0." + "0" * places))


def with_thousands_separators(count: Column) -> Column:
    """Format an integer with thousands separators, e.g. `12,345`."""
    return F.format_number(count, 0)
