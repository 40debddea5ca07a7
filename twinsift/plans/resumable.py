"""Banded LSH search with checkpointed stages, so that an interrupted run can resume."""

from collections.abc import Callable
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators.blocking import (
    generate_candidate_pairs,
    block_by_bucket_and_estimate,
)
from twinsift.operators.copies import SearchSides
from twinsift.operators.records import shingle_sets, unique_records
from twinsift.operators.search import verify_banded_pairs, group_and_band_signatures
from twinsift.operators.signatures import signatures
from twinsift.scaling.joins import lookup_join_pairs
from twinsift.settings import Settings
from twinsift.sources.store import Store
from twinsift.sources.text_files import read_lines

# Stages in execution order, each with the settings it depends on in addition to those of earlier stages.
STAGES = {
    "shingles": ("separator", "regex", "shingle_size", "wide_hashes"),
    "signatures": ("hash_count",),
    "candidates": ("band_size", "threshold"),
    "matches": (),
}


class ResumableRun:
    """A single run attempt. Attempts with the same ``work_dir`` share their completed stages.

    A stage is reused only if it was fully written, from the same input files and with the same settings.
    """

    def __init__(
        self, spark: SparkSession, input_path: str, work_dir: str, settings: Settings
    ) -> None:
        self._spark = spark
        self._input_path = input_path
        self._settings = settings
        self._stores = {name: Store(spark, f"{work_dir}/{name}") for name in STAGES}

    def run(self, stop_after: str = "matches") -> list[str]:
        """Compute any missing or stale stages up to and including ``stop_after``, and return their names."""
        if stop_after not in STAGES:
            raise ValueError(f"no stage is named {stop_after!r}")
        steps: dict[str, Callable[[], DataFrame]] = {
            "shingles": self._shingles,
            "signatures": self._signatures,
            "candidates": self._candidates,
            "matches": self._matches,
        }
        computed = []
        for name, step in steps.items():
            if not self.is_finished(name):
                with self._stores[name].replace(**self._made_from[name]) as commit:
                    commit.write("rows", step())
                computed.append(name)
            if name == stop_after:
                break
        return computed

    def is_finished(self, name: str) -> bool:
        """Return whether the stage has a checkpoint for the current input and settings."""
        return self._stores[name].properties == self._made_from[name]

    def read(self, name: str = "matches") -> DataFrame:
        """Read a completed stage. ``matches`` has the columns ``id_a``, ``id_b``, ``n_bands`` and ``estimate``."""
        if not self.is_finished(name):
            raise FileNotFoundError(
                f"the stage {name!r} has not been run on this input with these settings"
            )
        return self._stores[name].read("rows")

    @cached_property
    def _made_from(self) -> dict[str, dict[str, Any]]:
        """Each stage's dependencies. Input files are fingerprinted by path, size and mtime to avoid reading them."""
        files = self._spark.read.format("binaryFile").load(
            self._input_path, recursiveFileLookup=True
        )
        digest = "bit_xor(xxhash64(path, length, modificationTime)) AS input_digest"
        dependencies = (
            files.selectExpr("count(*) AS input_files", digest).first().asDict()
        )
        by_stage = {}
        for name, parameters in STAGES.items():
            by_stage[name] = dependencies = dependencies | {
                key: getattr(self._settings, key) for key in parameters
            }
        return by_stage

    @cached_property
    def _sides(self) -> SearchSides:
        return SearchSides(
            group_and_band_signatures(self.read("signatures"), self._settings)
        )

    def _shingles(self) -> DataFrame:
        shingle_size = self._settings.shingle_size
        lines = read_lines(self._spark, self._input_path)
        records = unique_records(
            lines, shingle_size, self._settings.separator, regex=self._settings.regex
        )
        return shingle_sets(records, shingle_size, run_hash=self._settings.run_hash)

    def _signatures(self) -> DataFrame:
        return signatures(self.read("shingles"), self._settings.family)

    def _candidates(self) -> DataFrame:
        """Return candidate variant pairs, keyed by content fingerprints, which are stable across attempts."""
        blockings = block_by_bucket_and_estimate(
            self._sides, self._settings.hash_count, self._settings.threshold
        )
        return self._sides.pair_up(generate_candidate_pairs(blockings)).select(
            "content_a", "content_b"
        )

    def _matches(self) -> DataFrame:
        variants = self._sides.left.variants.select(
            "content", "slots", "signature", "bands"
        )
        pairs = lookup_join_pairs(
            self.read("candidates"), variants, variants, "content"
        )
        return self._sides.expand(
            verify_banded_pairs(pairs, self._settings.threshold), "n_bands", "estimate"
        )
