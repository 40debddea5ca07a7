"""Fail-fast validation of arguments and inputs, with descriptive error messages."""

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession


def require_positive(**sizes: int) -> None:
    """Raise ``ValueError`` unless every named size is at least 1."""
    for name, size in sizes.items():
        if size < 1:
            raise ValueError(f"{name} must be at least 1, not {size}")


def require_pattern(spark: SparkSession, pattern: str) -> None:
    """Raise ``ValueError`` unless Spark accepts the regular expression."""
    try:
        spark.sql(
            "SELECT rlike(text, ?) FROM VALUES ('') AS texts(text)", [pattern]
        ).collect()
    except SparkRuntimeException as exc:
        raise ValueError(f"{pattern!r} is not a valid regular expression") from exc


def require_unique_ids(df: DataFrame, id_col: str = "id") -> None:
    """Raise ``ValueError`` if any id is null or duplicated. Reads the id column only."""
    id_counts_df = df.groupBy(df[id_col].cast("string").alias("id")).count()
    violation = id_counts_df.where("id IS NULL OR count > 1").first()
    if violation is not None:
        problem = "is null" if violation["id"] is None else f"is {violation['id']!r}"
        raise ValueError(
            f"ids must be filled and unique, but {id_col} {problem} in {violation['count']} row(s)"
        )
