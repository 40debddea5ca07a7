"""A persistent index of signatures and LSH band entries, for searching the archive without reading its text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.analysis.texts import build_signatures, tokenize_texts
from twinsift.operators.blocking import get_bucket_collisions
from twinsift.operators.buckets import lsh_bands
from twinsift.operators.changes import (
    VERSION_COLUMNS,
    to_initial_versions,
    get_newer_versions,
)
from twinsift.operators.copies import GroupedRecords, SearchSides
from twinsift.operators.search import banded_search, group_and_band_signatures
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import Staged, stage
from twinsift.settings import Settings
from twinsift.sources.keyed import (
    KeyedTable,
    compact,
    build_entry_changes,
    net_entries,
    keep_latest_by,
)
from twinsift.sources.store import PendingCommit, Store


class SignatureIndex:
    """A MinHash LSH index stored in a single folder.

    The ``signatures`` table, sharded and sorted by id, holds each text's version with a ``state`` of ``signed``,
    ``too_short`` or ``deleted``. The ``bands`` table, sharded and sorted by hash, holds the bucket entries of the
    ``signed`` texts. A probe or merge reads only the buckets and ids it references, and a merge writes rows only for
    changed texts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> None:
        self.store = Store(spark, folder)
        self.settings = settings
        self._signatures = KeyedTable(
            self.store, "signatures", "id", keep_latest_by("id")
        )
        self._bands = KeyedTable(self.store, "bands", "band_hash", net_entries)
        self._tables = [self._signatures, self._bands]

    def build(self, texts: DataFrame) -> None:
        """Index texts (``id``, ``body``), fully overwriting any existing index in the folder."""
        with self.store.replace(index=self._parameters()) as commit:
            self._write_first(commit, to_initial_versions(texts))

    def merge(self, changes: DataFrame) -> bool:
        """Apply upserts and deletes, computing signatures only for changed texts. Return whether any change was new.

        Batches may arrive out of order or be replayed: a change never overwrites a newer one.
        """
        self._require_same_parameters()
        versions, superseded = get_newer_versions(changes, self._signatures.matching)
        if versions.rows:
            with self.store.append() as commit:
                self._write_changed(commit, versions, superseded)
        return bool(versions.rows)

    def compact(self, *, fully: bool = True) -> None:
        """Drop superseded rows from all modified shards, or only from those due for compaction if ``fully`` is false.

        Tombstones are retained so that late-arriving changes cannot restore deleted ids.
        """
        compact(self._tables, fully=fully)

    def signatures(self) -> DataFrame:
        """Return ``id``, ``changed_at``, ``change_id``, ``n_words`` and ``signature`` for every indexed text."""
        return self._current(self._signatures).where("state = 'signed'").drop("state")

    def bands(self) -> DataFrame:
        """Return ``id``, ``band_idx`` and ``band_hash`` for every indexed text."""
        return self._current(self._bands).drop("weight")

    def left_out(self) -> DataFrame:
        """Return ``id`` and ``n_words`` for the texts that are too short to be indexed."""
        return (
            self._current(self._signatures)
            .where("state = 'too_short'")
            .select("id", "n_words")
        )

    def entries(self) -> DataFrame:
        """Return ``signatures`` joined with each text's ordered ``band_hashes`` from the band table."""
        band_hashes = F.expr(
            "sort_array(collect_list(struct(band_idx, band_hash))).band_hash AS band_hashes"
        )
        return self.signatures().join(
            self.bands().groupBy("id").agg(band_hashes).hint("merge"), "id"
        )

    def against(
        self, signatures_df: DataFrame, min_shared_buckets: int = 1
    ) -> SearchSides:
        """Build search sides with the given signatures on the left and their indexed candidates on the right.

        Candidates are texts that may share at least ``min_shared_buckets`` buckets with one of the signatures. Callers
        that only need matches can pass ``Settings.fewest_shared_bands``. This avoids fetching texts that collide with
        the batch by chance or through boilerplate, whose number grows with both batch and archive size.
        """
        probes = group_and_band_signatures(signatures_df, self.settings)
        return SearchSides(
            probes,
            group_and_band_signatures(
                self._near(probes, min_shared_buckets), self.settings
            ),
        )

    def probe(self, texts: DataFrame) -> DataFrame:
        """Return each text's ``id``, ``n_candidates``, ``n_matches`` and best match (``best_id``, ``best_estimate``)."""
        sides = self.against(build_signatures(texts, self.settings))
        candidates = (
            get_bucket_collisions(sides)
            .select("node_a", "node_b", "copies_b")
            .distinct()
        )
        matches = banded_search(sides, self.settings).variant_pairs()
        matches = matches.select("node_a", "copies_b", "first_id_b", "estimate")
        node_stats = (
            candidates.unionByName(matches, allowMissingColumns=True)
            .groupBy(F.col("node_a").alias("node"))
            .agg(
                F.expr("sum(copies_b) FILTER (WHERE estimate IS NULL) AS n_candidates"),
                F.expr(
                    "sum(copies_b) FILTER (WHERE estimate IS NOT NULL) AS n_matches"
                ),
                F.expr(
                    "min(struct(-estimate, first_id_b, estimate)) FILTER (WHERE estimate IS NOT NULL) AS best"
                ),
            )
        )
        text_stats = stage(
            lookup_join(sides.left.members_with("node"), stage(node_stats), ["node"])
        )
        return lookup_join(
            texts.select("id"), text_stats, ["id"], "left", skewed=False
        ).selectExpr(
            "id",
            "zeroifnull(n_candidates) AS n_candidates",
            "zeroifnull(n_matches) AS n_matches",
            "best.first_id_b AS best_id",
            "best.estimate AS best_estimate",
        )

    def _parameters(self) -> dict:
        settings = self.settings
        family = self.settings.family
        return {
            "separator": settings.separator,
            "regex": settings.regex,
            "shingle_size": settings.shingle_size,
            "hash_count": settings.hash_count,
            "band_size": settings.band_size,
            "wide_hashes": settings.wide_hashes,
            "coefficients": {"a": list(family.a), "b": list(family.b)},
        }

    def _require_same_parameters(self) -> None:
        stored = self.store.properties.get("index")
        expected = self._parameters()
        if stored is None:
            raise FileNotFoundError(f"{self.store.folder} holds no index")
        if mismatched := [
            name for name in stored | expected if stored.get(name) != expected.get(name)
        ]:
            raise ValueError(
                f"the index in {self.store.folder} was made with another {', '.join(mismatched)}"
            )

    def _current(self, table: KeyedTable) -> DataFrame:
        self._require_same_parameters()
        return table.rows()

    def _near(self, probes: GroupedRecords, min_shared_buckets: int) -> DataFrame:
        """Return ``id`` and ``signature`` for texts sharing at least ``min_shared_buckets`` buckets with the probes."""
        self._require_same_parameters()
        entries = self._bands.matching(
            probes.variants.frame.selectExpr("explode(bands) AS band_hash")
        )
        if min_shared_buckets > 1:
            entries = (
                entries.groupBy("id").count().where(f"count >= {min_shared_buckets}")
            )
        return _select_signatures(self._signatures.matching(entries))

    def _write_versions(
        self,
        commit: PendingCommit,
        versions: DataFrame,
        superseded: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert the versions' signatures and band entries, and return ``id`` and ``signature`` for ``signed`` rows."""
        settings = self.settings

        def build_band_entries(df: DataFrame) -> DataFrame:
            return lsh_bands(
                _select_signatures(df), settings.band_size, settings.band_hash
            )

        signatures_df = tokenize_texts(versions, settings).withColumn(
            "signature", settings.signature(settings.shingles())
        )
        state = "CASE WHEN deleted THEN 'deleted' WHEN signature IS NULL THEN 'too_short' ELSE 'signed' END AS state"
        stored = self._signatures.add(
            commit,
            signatures_df.selectExpr(
                "id", *VERSION_COLUMNS, "n_words", "signature", state
            ),
        )
        self._bands.add(
            commit,
            build_entry_changes(
                build_band_entries(stored),
                None if superseded is None else build_band_entries(superseded),
            ),
        )
        return _select_signatures(stored)

    def _write_first(self, commit: PendingCommit, versions: DataFrame) -> None:
        self._write_versions(commit, versions)

    def _write_changed(
        self, commit: PendingCommit, versions: Staged, superseded: DataFrame
    ) -> None:
        self._write_versions(commit, versions.frame, superseded)


def _select_signatures(versions: DataFrame) -> DataFrame:
    return versions.where("state = 'signed'").select("id", "signature")
