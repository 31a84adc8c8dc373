"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, lit, nanvl, when, zip_with


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(column, lit(None).cast("double"))


def finite_or_null(column: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), column)


def truncate(column: Column) -> Column:
    """Return the integer part of a double, rounding toward zero."""
    return column - column % 1


def logistic(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + exp(-log_odds))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
