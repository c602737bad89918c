"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Without this binding, an array referenced inside a ``transform`` is recomputed per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a column's expression into every filter on it, but cannot push
    through a generator.
    """
    return F.explode(F.array(value))
