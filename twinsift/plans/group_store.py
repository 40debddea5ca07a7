"""Incrementally maintained story groups. Update cost scales with the edits and deletes, not the archive size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.analysis.texts import tokenize_texts
from twinsift.operators.changes import (
    VERSION_COLUMNS,
    to_initial_versions,
    get_newer_versions,
)
from twinsift.operators.copies import GroupedRecords, SearchSides, collapse
from twinsift.operators.graph import connected_components
from twinsift.operators.grouping import find_spanning_edges, with_group
from twinsift.operators.search import jaccard_search
from twinsift.scaling.frequencies import rarest_tokens
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import Staged, stage, stage_table
from twinsift.settings import Settings
from twinsift.sources.keyed import (
    KeyedTable,
    compact,
    build_entry_changes,
    net_entries,
    keep_latest_by,
)
from twinsift.sources.store import PendingCommit, Store

# Shingles found in more distinct texts than this are stored as common and excluded from prefixes where possible.
_COMMON_TOKEN_THRESHOLD = 4


class GroupStore:
    """Persisted group assignments. A group is a connected component of exact Jaccard matches, keyed by its minimum id.

    The ``sets`` table holds each text's shingles, and ``groups`` its latest group change (``old_group``,
    ``new_group``). The group is null while the text is absent or too short. ``members`` maps groups to their texts.
    ``prefixes`` is the prefix-filter index for finding a new text's candidates: any two matching texts share one of
    their first few shingles, under an ordering that the ``common`` table fixes at build time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> None:
        self.store = Store(spark, folder)
        self.settings = settings
        self._sets = KeyedTable(self.store, "sets", "id", keep_latest_by("id"))
        self._moves = KeyedTable(self.store, "groups", "id", keep_latest_by("id"))
        self._members = KeyedTable(self.store, "members", "group_id", net_entries)
        self._prefixes = KeyedTable(self.store, "prefixes", "token", net_entries)
        self._common = KeyedTable(self.store, "common", "token")

    def build(self, texts: DataFrame) -> None:
        """Group texts (``id``, ``body``), overwriting any existing store in the folder."""
        with self.store.replace(groups=self._parameters()) as commit:
            sets = self._write_sets(commit, to_initial_versions(texts))
            grouped_sets = collapse(sets, "shingles")
            counts = (
                _explode_shingles(grouped_sets.variants.frame)
                .groupBy("token")
                .agg(F.count("*").alias("frequency"))
            )
            self._common.add(
                commit, counts.where(f"frequency > {_COMMON_TOKEN_THRESHOLD}")
            )
            self._prefixes.add(commit, self._first_entries(grouped_sets))
            edges = find_spanning_edges(
                jaccard_search(SearchSides(grouped_sets), self.settings.threshold)
            )
            assignments = with_group(
                grouped_sets.members_with("first_id"),
                connected_components(edges),
                "new_group",
            )
            self._write_moves(
                commit,
                assignments.selectExpr("id", "STRING(NULL) AS old_group", "new_group"),
            )

    def groups(self) -> DataFrame:
        """Return ``id`` and ``group_id`` for every text that has shingles."""
        return _get_group_assignments(self._moves.rows())

    def apply(self, changes: DataFrame) -> DataFrame:
        """Apply upserts and deletes idempotently, in any order, and return the resulting group changes.

        Only a group that loses a member can split, so its members are searched again along with the new versions.
        Other groups that a new version may match stay intact and are contracted to single nodes. No other text is read.
        """
        if self.store.properties.get("groups") != self._parameters():
            raise ValueError(
                f"{self.store.folder} holds no groups made with these settings"
            )
        versions, superseded = get_newer_versions(changes, self._sets.matching)
        affected = stage(
            self._members.matching(
                _get_group_assignments(self._moves.matching(versions.frame))
            ).drop("weight")
        )
        with self.store.append() as commit:
            new_sets = self._write_sets(commit, versions.frame)
            deltas = build_entry_changes(new_sets).union(
                _select_shingle_sets(superseded).withColumn("weight", F.lit(-1))
            )
            entries = stage(
                self._prefix_entries(
                    deltas, self._common.matching(_explode_shingles(deltas))
                )
            ).frame
            self._prefixes.add(commit, net_entries(entries))

            unchanged = lookup_join(
                affected.frame, versions.select("id"), ["id"], "left_anti", skewed=False
            )
            candidates = self._touched(entries.where("weight > 0"), affected)
            nodes = stage(
                unchanged.selectExpr("id", "id AS first_id", "TRUE AS loose").union(
                    candidates
                )
            )
            stored = lookup_join(
                self._sets.matching(nodes.frame), nodes, ["id"], skewed=False
            )
            node_sets = stored.select("first_id", "loose", "shingles").union(
                new_sets.selectExpr("id", "TRUE", "shingles")
            )
            return self._write_moves(
                commit,
                self._moves_from(self._regrouped(stage(node_sets).frame), affected),
            )

    def compact(self) -> None:
        """Rewrite modified shards, keeping only the latest version and group change for each text."""
        compact([self._sets, self._moves, self._members, self._prefixes], fully=True)

    def _parameters(self) -> dict:
        names = ("separator", "regex", "shingle_size", "wide_hashes", "threshold")
        return {name: getattr(self.settings, name) for name in names}

    def _first_entries(self, grouped_sets: GroupedRecords) -> DataFrame:
        """Compute ``_prefix_entries`` for the sets ``common`` was built from, without shuffling a row per shingle."""
        threshold = min(self.settings.threshold, 1.0)
        if threshold <= 0:
            return grouped_sets.members_with("shingles").selectExpr(
                "shingles[0] * 0 AS token", "id", "1 AS weight"
            )
        skipped = f"greatest(floor({threshold}D * size(shingles)) - 1, 0) AS skipped"
        sets = grouped_sets.variants.frame.selectExpr(
            "node", "content", skipped, "shingles AS tokens"
        )
        rarest = rarest_tokens(
            sets,
            grouped_sets.variants.column_bytes["shingles"],
            least=_COMMON_TOKEN_THRESHOLD + 1,
            keep_rare=True,
        )
        prefixes = lookup_join(
            grouped_sets.members.frame,
            stage_table(rarest).select("content", "tokens"),
            ["content"],
        )
        return prefixes.selectExpr("explode(tokens) AS token", "id", "1 AS weight")

    def _prefix_entries(self, sets: DataFrame, common_tokens: DataFrame) -> DataFrame:
        """Return ``token``, ``id`` and ``weight`` for each shingle in a set's prefix under rarest-first ordering."""
        threshold = min(self.settings.threshold, 1.0)
        if threshold <= 0:
            return sets.selectExpr("shingles[0] * 0 AS token", "id", "weight")
        tokens = _explode_shingles(sets.withColumn("size", F.size("shingles"))).select(
            "token", "id", "weight", "size"
        )
        frequencies = lookup_join(
            tokens,
            stage(common_tokens),
            ["token"],
            "left",
            count_in=common_tokens,
            weight="frequency",
        )
        rank = F.expr(
            "row_number() OVER (PARTITION BY id, weight ORDER BY frequency DESC NULLS LAST, token)"
        )
        prefix_tokens = frequencies.withColumn("reach", rank).where(
            f"reach >= floor({threshold}D * size)"
        )
        return prefix_tokens.select("token", "id", "weight")

    def _touched(self, new_entries: DataFrame, affected: Staged) -> DataFrame:
        """Find texts in intact groups that share a prefix token with a new version. Their node id is their group id."""
        candidates = lookup_join(
            self._prefixes.matching(new_entries),
            affected.select("id"),
            ["id"],
            "left_anti",
            skewed=False,
        )
        return _get_group_assignments(self._moves.matching(candidates)).selectExpr(
            "id", "group_id AS first_id", "FALSE AS loose"
        )

    def _regrouped(self, node_sets: DataFrame) -> DataFrame:
        """Match ``loose`` texts against all nodes, and return each node's ``first_id``, ``loose`` and ``new_group``."""
        nodes = node_sets.withColumnRenamed("first_id", "id")
        sides = SearchSides(
            collapse(nodes.where("loose"), "shingles"), collapse(nodes, "shingles")
        )
        duplicate_edges = sides.right.members_with("first_id").select("id", "first_id")
        edges = find_spanning_edges(
            jaccard_search(sides, self.settings.threshold)
        ).union(duplicate_edges)
        distinct_nodes = node_sets.select("first_id", "loose").distinct()
        return stage(
            with_group(distinct_nodes, connected_components(edges), "new_group")
        ).frame

    def _moves_from(self, assignments: DataFrame, affected: Staged) -> DataFrame:
        """Return group changes for regrouped or removed texts, and for all members of groups whose id changed."""
        regrouped = assignments.where("loose").selectExpr("first_id AS id", "new_group")
        renamed_groups = assignments.where(
            "NOT loose AND first_id != new_group"
        ).selectExpr("first_id AS group_id", "new_group")
        reassigned = lookup_join(
            self._members.matching(renamed_groups).drop("weight"),
            stage(renamed_groups),
            ["group_id"],
        )
        combined = (
            affected.frame.join(regrouped, "id", "full")
            .unionByName(reassigned)
            .withColumnRenamed("group_id", "old_group")
        )
        return combined.where("old_group IS DISTINCT FROM new_group")

    def _write_sets(self, commit: PendingCommit, versions: DataFrame) -> DataFrame:
        """Shingle and write the versions, and return ``id`` and ``shingles`` for those that have shingles."""
        shingles_df = tokenize_texts(versions, self.settings).withColumn(
            "shingles", self.settings.shingles()
        )
        return _select_shingle_sets(
            self._sets.add(
                commit, shingles_df.select("id", *VERSION_COLUMNS, "shingles")
            )
        )

    def _write_moves(
        self, commit: PendingCommit, group_changes: DataFrame
    ) -> DataFrame:
        stored = self._moves.add(commit, group_changes)
        entries = stored.selectExpr(
            "id", "stack(2, new_group, 1, old_group, -1) AS (group_id, weight)"
        )
        self._members.add(commit, entries.where("group_id IS NOT NULL"))
        return stored


def _select_shingle_sets(versions: DataFrame) -> DataFrame:
    return versions.where("shingles IS NOT NULL").select("id", "shingles")


def _get_group_assignments(latest_changes: DataFrame) -> DataFrame:
    return latest_changes.where("new_group IS NOT NULL").selectExpr(
        "id", "new_group AS group_id"
    )


def _explode_shingles(sets: DataFrame) -> DataFrame:
    return sets.withColumn("token", F.explode("shingles"))
