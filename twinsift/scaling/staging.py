"""Materialize intermediate results to shared storage, collecting size metrics during the write.

A staged result survives executor loss, and its exact size is known without running an extra job.
Joins use that measured size, never an estimate, to decide whether a table can be broadcast.
"""

import atexit
import json
import shutil
import tempfile
import uuid
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from twinsift.scaling.limits import broadcast_bytes

_STEPS_PER_TABLE = 3

# Per-row overhead of a broadcast hash table.
_HASH_ENTRY_BYTES = 24


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts until Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="twinsift-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_shared_folder(spark)}/work-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with its row count, per-column size in bytes, and any custom metrics."""

    frame: DataFrame
    rows: int
    column_bytes: dict[str, int]
    measures: dict[str, Any]

    @property
    def bytes(self) -> int:
        """Total in-memory size of all columns."""
        return sum(self.column_bytes.values())

    @property
    def broadcast_bytes(self) -> int:
        """In-memory size including broadcast hash table overhead."""
        return self.bytes + self.rows * _HASH_ENTRY_BYTES

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.broadcast_bytes <= broadcast_bytes(self.frame)

    def select(self, *columns: str, **aliases: str) -> "Staged":
        """Select a subset of columns; pass ``new="old"`` to rename one."""
        column_map = {name: name for name in columns} | aliases
        frame = self.frame.selectExpr(
            *(f"`{old}` AS `{new}`" for new, old in column_map.items())
        )
        return replace(
            self,
            frame=frame,
            column_bytes={
                new: self.column_bytes[old] for new, old in column_map.items()
            },
        )

    def suffixed(self, suffix: str) -> "Staged":
        """Append a suffix to every column name."""
        return self.select(**{name + suffix: name for name in self.column_bytes})


def stage(frame: DataFrame, **measures: str) -> Staged:
    """Eagerly checkpoint a DataFrame and collect its metrics. Each measure is a SQL aggregate expression."""
    get_shared_folder(frame.sparkSession)
    observed = frame.observe("staged", _totals_struct(frame, measures))
    checkpointed = observed.checkpoint()
    # Read the metrics directly: an Observation waits for a listener event, which slows a chain of many small steps.
    metrics = json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("staged").json()
    )
    return _measured(checkpointed, metrics["totals"])


def stage_table(frame: DataFrame, **measures: str) -> Staged:
    """Like ``stage``, but write Parquet so that wide results benefit from compression and column pruning."""
    spark = frame.sparkSession
    observation = Observation()
    path = new_scratch_folder(spark)
    frame.observe(observation, _totals_struct(frame, measures)).write.parquet(path)
    return _measured(
        spark.read.schema(frame.schema).parquet(path),
        observation.get["totals"].asDict(recursive=True),
    )


def stage_step(frame: DataFrame, step: int, **measures: str) -> Staged:
    """Stage the result of one iteration of a loop.

    A checkpoint retains the planner's size estimate, whose digit count multiplies with every self-join until planning
    stalls. Every few iterations the result is written to Parquet instead, which resets the estimate.
    """
    return (
        stage(frame, **measures)
        if (step + 1) % _STEPS_PER_TABLE
        else stage_table(frame, **measures)
    )


def _totals_struct(frame: DataFrame, measures: dict[str, str]) -> Column:
    sizes_sql = ", ".join(
        f"zeroifnull(sum({_value_bytes_sql(field)}))" for field in frame.schema.fields
    )
    aggregates = {"rows": "count(*)", "sizes": f"array({sizes_sql})", **measures}
    return F.expr(
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in aggregates.items())}) AS totals"
    )


def _measured(stored: DataFrame, totals: dict[str, Any]) -> Staged:
    return Staged(
        stored,
        totals.pop("rows"),
        dict(zip(stored.columns, totals.pop("sizes"))),
        totals,
    )


def _value_bytes_sql(field: StructField) -> str:
    """Return a SQL expression for the in-memory size of one value of the field, in bytes."""
    quoted_name = f"`{field.name}`"
    match field.dataType:
        case StringType() | BinaryType():
            return f"16 + coalesce(octet_length({quoted_name}), 0)"
        case ArrayType(elementType=IntegerType()):
            return f"24 + 4L * coalesce(array_size({quoted_name}), 0)"
        case ArrayType(elementType=NumericType()):
            return f"24 + 8L * coalesce(array_size({quoted_name}), 0)"
        case ArrayType() | StructType() | MapType():
            return f"24 + 4L * coalesce(octet_length(to_json({quoted_name})), 0)"
        case _:
            return "8"
