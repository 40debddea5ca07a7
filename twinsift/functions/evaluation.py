"""Helpers that prevent Spark from re-evaluating expensive expressions.

Catalyst inlines a column's expression into every pushed-down filter and into the body of array
lambdas. A text of 50,000 words would otherwise be split 50,000 times.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column | str, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once per row regardless of how often ``fn`` references it."""
    return F.transform(F.array(value), lambda x: fn(x))[0]


def with_materialized_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but make downstream filters read it instead of recomputing it."""
    return df.withColumn(name, F.explode(F.array(value)))
