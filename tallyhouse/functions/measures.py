"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DOLLAR = 1e6


def micros(column: str) -> Column:
    """Convert a dollar amount to whole micros (millionths of a dollar).

    Sums are exact as doubles up to nine billion dollars. Larger totals keep ordinary double
    precision and cannot overflow.
    """
    return F.rint(F.col(column) * MICROS_PER_DOLLAR)


def sum_dollars(column: str) -> Column:
    """Sum dollar amounts, ignoring nulls. Summing in micros makes the total independent of row order."""
    return F.sum(micros(column)) / MICROS_PER_DOLLAR


def total(column: Column | str) -> Column:
    """Sum partial counts, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with 0, e.g. for counts on unmatched rows of an outer join."""
    return F.coalesce(column, F.lit(0))


def share(condition: Column) -> Column:
    """Return the fraction of rows where ``condition`` is true, treating null as false."""
    return F.avg(F.when(condition, 1).otherwise(0))
