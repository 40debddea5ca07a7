"""A signature index that also maintains a table of similar pairs incrementally across edits and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.operators.copies import SearchSides
from twinsift.operators.joins import lsh_matches
from twinsift.operators.search import banded_search, group_and_band_signatures
from twinsift.plans.index import SignatureIndex
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import Staged
from twinsift.settings import Settings
from twinsift.sources.keyed import KeyedTable, keep_latest_by
from twinsift.sources.store import PendingCommit


class PairIndex(SignatureIndex):
    """A signature index that also stores the pairs that share a bucket and whose estimate meets the threshold.

    The ``pairs`` table is a change log of ``id_a``, ``id_b``, ``old_estimate`` and ``estimate``. Each pair is stored
    in both directions so that a text's pairs are colocated. A merge appends only the pairs it adds, rescores or
    removes (with a null estimate), in the same commit as the signatures.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> None:
        super().__init__(spark, folder, settings)
        self._pairs = KeyedTable(
            self.store, "pairs", "id_a", keep_latest_by("id_a", "id_b")
        )
        self._tables.append(self._pairs)

    def pairs(self) -> DataFrame:
        """Return ``id_a``, ``id_b`` and ``estimate`` for the current pairs."""
        self._require_same_parameters()
        return (
            self._pairs.rows()
            .where("id_a < id_b AND estimate IS NOT NULL")
            .drop("old_estimate")
        )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge changes and return the changed pairs: ``id_a``, ``id_b``, ``outcome`` and the old and new estimates."""
        merged = self.merge(changes)
        latest_commit = self.store.newest()
        new_parts = [
            part
            for part in latest_commit.parts["pairs"]
            if merged and part.commit == latest_commit.name
        ]
        outcome = "CASE WHEN old_estimate IS NULL THEN 'added' WHEN estimate IS NULL THEN 'removed' ELSE 'rescored' END"
        pair_changes = self.store.history("pairs", new_parts).where("id_a < id_b")
        return pair_changes.selectExpr(
            "id_a",
            "id_b",
            f"{outcome} AS outcome",
            "old_estimate",
            "estimate AS new_estimate",
        )

    def _parameters(self) -> dict:
        return super()._parameters() | {"pair_threshold": self.settings.threshold}

    def _write_first(self, commit: PendingCommit, versions: DataFrame) -> None:
        self._log(
            commit,
            _to_insert_changes(
                lsh_matches(self._write_versions(commit, versions), self.settings)
            ),
        )

    def _write_changed(
        self, commit: PendingCommit, versions: Staged, superseded: DataFrame
    ) -> None:
        """Write the changed texts, recompute their LSH matches, and log the differences from their stored pairs."""
        changed_ids = versions.select("id")
        settings = self.settings
        signatures_df = self._write_versions(commit, versions.frame, superseded)
        changed = group_and_band_signatures(signatures_df, settings)
        candidates = self._near(changed, settings.fewest_shared_bands)
        unchanged = lookup_join(
            candidates, changed_ids, ["id"], "left_anti", skewed=False
        )
        search = banded_search(
            SearchSides(
                changed,
                group_and_band_signatures(unchanged.union(signatures_df), settings),
            ),
            settings,
        )
        new_pairs = _to_insert_changes(
            search.record_pairs("estimate").where("id_a != id_b")
        )

        old_pairs = self._pairs.matching(changed_ids.suffixed("_a").frame).selectExpr(
            "id_a", "id_b", "estimate", "NULL"
        )
        by_pair = new_pairs.union(old_pairs).groupBy(
            F.expr("least(id_a, id_b) AS id_a"), F.expr("greatest(id_a, id_b) AS id_b")
        )
        estimates = by_pair.agg(
            F.max("old_estimate").alias("old_estimate"),
            F.max("estimate").alias("estimate"),
        )
        self._log(commit, estimates.where("old_estimate IS DISTINCT FROM estimate"))

    def _log(self, commit: PendingCommit, pair_changes: DataFrame) -> None:
        symmetric_ids = "stack(2, id_a, id_b, id_b, id_a) AS (id_a, id_b)"
        self._pairs.add(
            commit, pair_changes.selectExpr(symmetric_ids, "old_estimate", "estimate")
        )


def _to_insert_changes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("id_a", "id_b", "DOUBLE(NULL) AS old_estimate", "estimate")
