"""Streaming file sources for landing directories, and helpers for replaying a table into one."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.sources.tables import SCHEMAS

# SQL expression for the time a row was first received, in epoch seconds.
RECEIVED_SECONDS_SQL = (
    "CAST(received_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT)"
)


def epoch_hour_sql(column: str) -> str:
    """Return a SQL expression that converts a timezone-naive timestamp to whole hours since the Unix epoch."""
    return f"unix_date(DATE({column})) * 24L + hour({column})"


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream text files from a directory and its subdirectories as a single ``line`` column."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.text(input_dir).toDF("line")


def read_submission_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream submissions from a Parquet directory, renaming ``submission_id`` to ``id``."""
    reader = spark.readStream.schema(SCHEMAS["submissions"]).options(
        maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(input_dir).withColumnRenamed("submission_id", "id")


def read_change_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream article changes from a Parquet directory, renaming ``article_id`` to ``id``."""
    reader = spark.readStream.schema(SCHEMAS["article_changes"]).options(
        maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(input_dir).withColumnRenamed("article_id", "id")


def split_into_batches(
    df: DataFrame, max_batches: int, order_expr: str = RECEIVED_SECONDS_SQL
) -> Iterator[DataFrame]:
    """Split rows into at most ``max_batches`` similarly sized batches, ordered by a non-null numeric SQL expression.

    Every row belongs to exactly one batch. Use this to backfill an incremental job in manageable steps.
    """
    quantiles = [i / max_batches for i in range(1, max_batches)]
    boundaries = sorted(
        set(
            df.selectExpr(f"{order_expr} AS position").approxQuantile(
                "position", quantiles, 0.01
            )
        )
    )
    for lower, upper in pairwise([float("-inf"), *boundaries, float("inf")]):
        yield df.where((F.expr(order_expr) > lower) & (F.expr(order_expr) <= upper))
