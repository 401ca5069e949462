"""Helpers that evaluate an expensive expression once where Catalyst would inline it at every reference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters read instead of recomputing.

    Catalyst pushes filters through a projection, but not through a generator.
    """
    return explode_outer(array(value))
