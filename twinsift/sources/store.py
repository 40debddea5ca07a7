"""A job's output directory: Parquet tables with atomic multi-table commits.

Each write goes to new ``<table>/commit=<name>/`` directories and becomes visible only once its manifest exists in
``_commits/``. A job that fails mid-write therefore leaves the previous result intact, and a replayed batch
is not stored twice. The latest manifest lists all live directories, and no others are read. Nothing is
overwritten or deleted. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinsift.scaling.ordering import top_n_per_group
from twinsift.sources.files import Folder


class Part(NamedTuple):
    """The files written by one commit to a table or to one of its shards."""

    commit: str
    shard: int | None = None
    bytes: int = 0

    @property
    def path(self) -> str:
        """Directory of this part, relative to the table root."""
        return f"commit={self.commit}" + (
            "" if self.shard is None else f"/shard={self.shard}"
        )


@dataclass(frozen=True)
class Commit:
    """A commit manifest listing each table's schema and parts, oldest first. Names sort in commit order."""

    name: str = "0"
    properties: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    parts: dict[str, list[Part]] = field(default_factory=dict)

    @property
    def number(self) -> int:
        """Commit sequence number, starting at 1; 0 if nothing has been committed."""
        return int(self.name.split("-")[0])


@dataclass(frozen=True)
class PendingCommit:
    """An in-progress commit that is not yet visible to readers."""

    store: "Store"
    commit: Commit

    def path(self, table: str) -> str:
        """Return this commit's directory for a table or for output in another format."""
        return f"{self.store.folder}/{table}/commit={self.commit.name}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write rows to a table and return a DataFrame backed by the written files."""
        df.write.partitionBy(list(partition_by)).parquet(self.path(table))
        self.enlist(table, df.schema, [Part(self.commit.name)])
        return (
            self.store.spark.read.schema(df.schema)
            .parquet(self.path(table))
            .select(df.columns)
        )

    def enlist(
        self,
        table: str,
        schema: StructType,
        parts: Sequence[Part],
        replaced: Sequence[Part] = (),
    ) -> None:
        """Register a table's schema and new parts in the manifest, removing any ``replaced`` parts."""
        removed = set(replaced)
        self.commit.schemas[table] = schema.jsonValue()
        self.commit.parts[table] = [
            *(part for part in self.commit.parts.get(table, ()) if part not in removed),
            *parts,
        ]


class Store:
    """The tables and properties stored in one output directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._manifests = Folder(spark, f"{folder}/_commits")
        self._known = Commit()

    @contextmanager
    def replace(self, **properties: Any) -> Iterator[PendingCommit]:
        """Open a commit that replaces all of the store's tables and properties."""
        yield from self._write(Commit(), properties)

    @contextmanager
    def append(self, **properties: Any) -> Iterator[PendingCommit]:
        """Open a commit that appends to the store's tables and updates its properties."""
        yield from self._write(self.newest(), properties)

    def newest(self) -> Commit:
        """Return the latest commit. Manifests are listed once; later calls only probe the next sequence numbers."""
        number = self._known.number
        if not number:
            number = max(
                (
                    int(name[:-5])
                    for name in self._manifests.names()
                    if name.endswith(".json")
                ),
                default=0,
            )
        while self._manifests.has(_manifest_name(number + 1)):
            number += 1
        if number > self._known.number:
            manifest = json.loads(self._manifests.read_text(_manifest_name(number)))
            parts = {
                table: [Part(*part) for part in raw_parts]
                for table, raw_parts in manifest.pop("parts").items()
            }
            self._known = Commit(**manifest, parts=parts)
        return self._known

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata recorded by writers, such as job parameters; empty for a new store."""
        return self.newest().properties

    def superseded(self) -> list[str]:
        """List directories of replaced or incomplete commits, which are safe to delete once all writers have stopped."""
        latest = self.newest()
        live_dirs = {
            (table, f"commit={part.commit}")
            for table, parts in latest.parts.items()
            for part in parts
        }
        return [
            f"{self.folder}/{table}/{name}"
            for table in Folder(self.spark, self.folder).names()
            for name in Folder(self.spark, f"{self.folder}/{table}").names()
            if name.startswith("commit=")
            and name != f"commit={latest.name}"
            and (table, name) not in live_dirs
        ]

    def path(self, table: str) -> str:
        """Return a table's directory in the latest commit."""
        if not self.newest().number:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return PendingCommit(self, self.newest()).path(table)

    def history(
        self, table: str, parts: Sequence[Part] | None = None, **extra_columns: str
    ) -> DataFrame:
        """Read the given parts of a table (all by default), including each row's ``commit``.

        ``extra_columns`` maps names to types for additional columns to read that are not in the table's schema.
        """
        latest = self.newest()
        base_path = f"{self.folder}/{table}"
        if table not in latest.schemas:
            raise FileNotFoundError(f"{self.folder} holds no table {table!r}")
        schema = StructType.fromJson(latest.schemas[table])
        for name, data_type in (extra_columns | {"commit": "string"}).items():
            schema.add(name, data_type)
        paths = [
            f"{base_path}/{part.path}"
            for part in (latest.parts[table] if parts is None else parts)
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(schema.names)
        )

    def read(self, table: str) -> DataFrame:
        """Read an append-only table."""
        return self.history(table).drop("commit")

    def _write(
        self, base: Commit, properties: dict[str, Any]
    ) -> Iterator[PendingCommit]:
        number = self.newest().number + 1
        name = f"{number:09d}-{uuid.uuid4().hex[:8]}"
        commit = Commit(
            name, base.properties | properties, dict(base.schemas), dict(base.parts)
        )
        yield PendingCommit(self, commit)
        self._manifests.create_text(_manifest_name(number), json.dumps(asdict(commit)))


def newest_rows(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate ``Store.history`` rows by key, keeping the row from the latest commit."""
    return top_n_per_group(history, key, [F.desc("commit")]).drop("commit", "place")


def _manifest_name(number: int) -> str:
    return f"{number:09d}.json"
