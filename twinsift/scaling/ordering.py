"""Window functions that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import stage


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **exprs: str
) -> DataFrame:
    """Add a running sum of each SQL expression per group, including the current row. Use ``"1"`` for row numbers.

    A plain window would process an entire group in one task. Instead, rows are range-partitioned evenly and each
    partition is summed independently. A group that spans partitions is offset by its preceding subtotals.
    Sampling the range boundaries scans ``df`` a second time, so it should be cheap to compute.
    """
    partition_cols = [*group_by, "_range"]
    partitioned_df = stage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).frame

    subtotals = partitioned_df.groupBy(*partition_cols).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items())
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        *partition_cols,
        *(F.sum(name).over(preceding_window).alias(name) for name in exprs),
    )
    offsets = stage(offsets.dropna(how="all", subset=list(exprs)))

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.zeroifnull(name) + F.expr(f"sum({expr})").over(running_window)
        for name, expr in exprs.items()
    }
    return (
        lookup_join(partitioned_df, offsets, partition_cols, "left")
        .withColumns(totals)
        .drop("_range")
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so skewed groups are reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {n}")


def top_n_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order of the SQL expressions, with a 1-based row number in ``place``."""
    top_df = df.orderBy(*map(F.expr, order_by)).limit(n)
    ranking = F.expr(
        f"sort_array(collect_list(struct({', '.join(order_by)}, struct(*) AS row))).row AS ranking"
    )
    return (
        top_df.agg(ranking)
        .selectExpr("posexplode(ranking) AS (i, row)")
        .selectExpr("i + 1 AS place", "row.*")
    )
