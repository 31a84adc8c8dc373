"""Helpers for combining boolean conditions across columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, explode, isnotnull, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def all_filled(columns: Iterable[str]) -> Column:
    """Return whether all ``columns`` are non-null."""
    return all_of(isnotnull(name) for name in columns)


def explode_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Explode the names of the true conditions into rows. Produces no rows if none are true."""
    return explode(
        array_compact(
            array(*[when(condition, name) for name, condition in conditions.items()])
        )
    )
