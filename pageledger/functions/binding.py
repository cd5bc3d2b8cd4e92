"""Helpers for binding an expensive expression so that Spark evaluates it once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator expression so that the optimizer cannot inline it."""
    return explode(array(value))
