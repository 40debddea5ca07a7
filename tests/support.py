"""Helpers for building inputs and comparing results."""

import math
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import bounds

# Limits low enough for a hundred rows to exercise every large-input code path: salting, tiling and iteration.
LOW_LIMITS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.twinsift.rowsPerKey": "3",
    "spark.twinsift.tileSide": "4",
    "spark.twinsift.edgesPerTask": "25",
    "spark.twinsift.commitsBeforeCompaction": "1",
}


def new_session(spark, conf):
    """Create a separate SparkSession with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def frame(spark, schema, rows):
    """Create a small DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def read_text_lines(directory):
    """Read the lines of a directory's part files in filename order."""
    part_files = sorted(Path(directory.removeprefix("file:")).glob("part-*"))
    return "".join(path.read_text(encoding="utf-8") for path in part_files).split("\n")[
        :-1
    ]


def collect_sorted_rows(table):
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in table.collect())


def shuffled_rows(table):
    """Return the number of shuffle records written, from the plan metrics of an already collected DataFrame."""
    return _collect_shuffle_metric(table, "shuffleRecordsWritten")


def shuffled_bytes(table):
    """Return the uncompressed shuffle size in bytes for an already collected DataFrame."""
    return _collect_shuffle_metric(table, "dataSize")


def _collect_shuffle_metric(table, metric):
    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(table._jdf.queryExecution().executedPlan())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_query_result(query_name, rows, expected):
    """Check a query's rows against the brute-force result, or against bounds if the result is not unique."""
    if hasattr(bounds, query_name):
        getattr(bounds, query_name)(rows, expected)
    else:
        assert_same_rows(rows, getattr(expected, query_name)())


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
