"""Text provenance: source attribution, lineage, feed overlap and revision drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.analysis.texts import (
    symmetrize_pairs,
    collapse_duplicate_texts,
    build_signatures,
    tokenize_texts,
)
from twinsift.functions.scores import jaccard
from twinsift.operators.changes import VERSION_COLUMNS, to_initial_versions
from twinsift.operators.copies import (
    GroupedRecords,
    SearchSides,
    collapse,
    expand_to_members,
)
from twinsift.operators.graph import find_roots
from twinsift.operators.records import shingle
from twinsift.operators.search import (
    containment_search,
    estimate_search,
    jaccard_search,
)
from twinsift.scaling.joins import (
    find_skewed_keys,
    lookup_join,
    lookup_join_pairs,
    tiled_join,
    union_all,
)
from twinsift.scaling.ordering import with_running_totals
from twinsift.scaling.staging import Staged, stage, stage_step
from twinsift.settings import Settings


def find_earliest_sources(texts: DataFrame, settings: Settings) -> DataFrame:
    """Attribute each text to the earliest preceding text whose estimated similarity meets the threshold.

    Texts are ordered by (``published_at``, ``id``); undated texts are excluded. The output columns are ``id``,
    ``n_sources``, ``source_id``, ``estimate`` and ``lag_seconds``.
    """
    collapsed = collapse(
        build_signatures(
            texts.where("published_at IS NOT NULL"), settings, "published_at"
        ),
        "signature",
    )
    pairs = estimate_search(
        SearchSides(collapsed), settings.hash_count, settings.threshold
    ).variant_pairs()
    symmetric_pairs = stage(
        symmetrize_pairs(pairs, ["content", "copies", "slots"], "estimate")
    ).frame

    candidates = lookup_join(
        symmetric_pairs, _get_earliest_members(collapsed).suffixed("_b"), ["content_b"]
    )
    sources = stage(
        candidates.groupBy("content_a").agg(
            F.expr("min(struct(published_at_b, id_b, estimate)) AS source")
        )
    )
    source_counts = stage(
        _count_earlier_neighbours(collapsed, symmetric_pairs).where("n_sources > 0")
    ).frame
    return lookup_join(
        source_counts, sources.select("source", content="content_a"), ["content"]
    ).selectExpr(
        "id",
        "n_sources",
        "source.id_b AS source_id",
        "source.estimate",
        "CAST(published_at - source.published_at_b AS BIGINT) AS lag_seconds",
    )


def trace_lineage(texts: DataFrame, settings: Settings) -> DataFrame:
    """Trace each dated text back to its root: ``id``, ``parent_id``, ``jaccard``, ``root_id`` and ``depth``.

    The parent is the most similar earlier text that meets the threshold, with ties going to the earliest. The
    parent of a duplicate is always its variant's original (earliest member), so only originals need to be compared
    with other variants.
    """
    collapsed = collapse_duplicate_texts(
        texts.where("published_at IS NOT NULL"), settings, "published_at"
    )
    originals = _get_earliest_members(collapsed)
    pairs = jaccard_search(SearchSides(collapsed), settings.threshold).variant_pairs()
    dated_pairs = lookup_join_pairs(
        symmetrize_pairs(pairs, ["content"], "jaccard"), originals, originals, "content"
    )
    candidates = dated_pairs.where("(published_at_b, id_b) < (published_at_a, id_a)")
    best_matches = candidates.groupBy("id_a").agg(
        F.expr("min(struct(-jaccard, published_at_b, id_b, jaccard)) AS best")
    )
    parents = stage(
        best_matches.selectExpr("id_a AS id", "best.id_b AS parent_id", "best.jaccard")
    )

    lineage = stage(lookup_join(parents.frame, find_roots(parents.frame), ["id"]))
    variant_lineage = stage(
        lookup_join(originals.frame, lineage, ["id"], "left")
    ).select("content", "parent_id", "jaccard", "root_id", "depth", original_id="id")
    return lookup_join(
        collapsed.members.frame, variant_lineage, ["content"]
    ).selectExpr(
        "id",
        "IF(id = original_id, parent_id, original_id) AS parent_id",
        "IF(id = original_id, jaccard, 1D) AS jaccard",
        "coalesce(root_id, original_id) AS root_id",
        "coalesce(depth, 0) + IF(id = original_id, 0, 1) AS depth",
    )


def find_covering_sources(
    texts: DataFrame, sources: DataFrame, settings: Settings, least_percent: int
) -> DataFrame:
    """Find the sources that each text was assembled from, using greedy set cover.

    Each iteration selects the source with the most uncovered shingles, breaking ties by smallest id. It must add
    at least ``least_percent`` percent of the text's shingles. The output columns are ``id``, ``place`` (1-based),
    ``source_id``, ``n_new`` (newly covered shingles), ``n_shared`` (all shared shingles) and the cumulative
    ``covered_share``.

    Only sources containing that minimum share can be selected, so one containment search finds all candidates.
    Each iteration processes all texts at once, and there are at most ``100 / least_percent`` iterations.
    """
    sides = SearchSides(
        collapse_duplicate_texts(texts, settings),
        collapse_duplicate_texts(sources, settings),
    )
    candidates = containment_search(sides, least_percent / 100).variant_pairs()
    candidates = candidates.selectExpr(
        "content_a AS content",
        "first_id_b AS source_id",
        "size(shingles_a) AS size",
        "n_shared",
        "0 AS covered",
        "array_intersect(shingles_a, shingles_b) AS new",
    )
    ranking_sql = "struct(-size(new), source_id, n_shared, (covered + size(new)) / size AS covered_share, new)"
    selections = []
    for iteration in range(1, 100 // least_percent + 1):
        remaining = stage_step(candidates, iteration)
        if selections and not remaining.rows:
            break
        best_sources = stage(
            remaining.frame.groupBy("content").agg(
                F.expr(f"min({ranking_sql}) AS best")
            )
        )
        selections.append(
            best_sources.frame.selectExpr("content", f"{iteration} AS place", "best.*")
        )
        updated_candidates = lookup_join(
            remaining.frame, best_sources, ["content"]
        ).withColumns(
            {
                "new": F.array_except("new", "best.new"),
                "covered": F.expr("covered + size(best.new)"),
            }
        )
        candidates = updated_candidates.where(
            f"100L * size(new) >= {least_percent}L * size"
        ).drop("best")
    output_cols = ("place", "source_id", "n_new", "n_shared", "covered_share")
    covering_sources = stage(
        union_all(selections)
        .withColumn("n_new", F.size("new"))
        .select("content", *output_cols)
    )
    return lookup_join(sides.left.members.frame, covering_sources, ["content"]).select(
        "id", *output_cols
    )


def feed_overlap(texts: DataFrame, settings: Settings) -> DataFrame:
    """Measure content overlap for each ordered (``feed``, ``other_feed``) pair with at least one match.

    ``n_pairs`` counts ordered matching text pairs, ``n_articles`` counts the texts of ``feed`` in those pairs, and
    ``share`` is their fraction of all comparable texts in ``feed``. Counts are aggregated per variant and feed,
    without materializing individual text pairs.
    """
    collapsed = collapse_duplicate_texts(
        texts.where("feed IS NOT NULL"), settings, "feed"
    )
    variant_feed_counts = stage(
        collapsed.members.frame.groupBy("content", "feed").agg(
            F.count("*").alias("texts")
        )
    )
    pairs = jaccard_search(SearchSides(collapsed), settings.threshold).variant_pairs()

    def join_feed_counts(df: DataFrame, suffix: str) -> DataFrame:
        left = stage(df).frame
        right = variant_feed_counts.suffixed(suffix).frame
        join_keys = [f"content{suffix}"]
        return tiled_join(
            left, right, join_keys, find_skewed_keys(left, right, join_keys)
        )

    neighbour_feeds = join_feed_counts(symmetrize_pairs(pairs, ["content"]), "_b")
    matches_per_feed = neighbour_feeds.groupBy("content_a", "feed_b").agg(
        F.sum("texts_b").alias("matching"),
        F.expr("bool_or(content_a = content_b) AS counts_itself"),
    )
    match_counts = join_feed_counts(matches_per_feed, "_a").selectExpr(
        "feed_a AS feed",
        "feed_b AS other_feed",
        "texts_a",
        "matching - IF(counts_itself AND feed_a = feed_b, 1, 0) AS partners",
    )
    overlap = (
        match_counts.where("partners > 0")
        .groupBy("feed", "other_feed")
        .agg(
            F.expr("sum(texts_a * partners) AS n_pairs"),
            F.sum("texts_a").alias("n_articles"),
        )
    )
    feed_sizes = stage(
        variant_feed_counts.frame.groupBy("feed").agg(F.sum("texts").alias("feed_size"))
    )
    return lookup_join(stage(overlap).frame, feed_sizes, ["feed"]).selectExpr(
        "feed", "other_feed", "n_pairs", "n_articles", "n_articles / feed_size AS share"
    )


def revision_drift(
    texts: DataFrame, changes: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the Jaccard similarity of each ``put`` to the previous and first versions of its text.

    The output columns are ``change_id``, ``id``, ``version_no``, ``jaccard_previous`` and ``jaccard_first``.

    An id's versions are its initial text, if any, followed by its puts in order. A score is null for version 1 or
    when either version is too short. The versions of a skewed id are numbered and compared across many tasks.
    """
    puts = (
        changes.where("op = 'put'")
        .dropDuplicates(["change_id"])
        .select("id", *VERSION_COLUMNS, "body")
    )
    edited_ids = stage(changes.where("op = 'put'").select("id").distinct())
    versions = (
        to_initial_versions(lookup_join(texts, edited_ids, ["id"], "left_semi"))
        .drop("deleted")
        .unionByName(puts)
    )
    shingled = stage(
        shingle(
            tokenize_texts(versions, settings), settings.shingle_size, settings.run_hash
        )
    ).frame
    numbered = stage(
        with_running_totals(shingled, ["id"], VERSION_COLUMNS, version_no="1")
    )

    previous = numbered.select(
        "id", previous_no="version_no", previous_shingles="shingles"
    )
    first = stage(
        numbered.frame.where("version_no = 1").selectExpr(
            "id", "shingles AS first_shingles"
        )
    )
    current = numbered.frame.where("change_id IS NOT NULL").selectExpr(
        "*", "version_no - 1 AS previous_no"
    )
    return lookup_join(
        lookup_join(current, previous, ["id", "previous_no"], "left"),
        first,
        ["id"],
        count_in=current,
    ).select(
        "change_id",
        "id",
        F.col("version_no").cast("int"),
        jaccard("shingles", "previous_shingles").alias("jaccard_previous"),
        F.when(F.col("version_no") > 1, jaccard("shingles", "first_shingles")).alias(
            "jaccard_first"
        ),
    )


def _get_earliest_members(collapsed: GroupedRecords) -> Staged:
    """Return each variant's ``content`` with the ``published_at`` and ``id`` of its earliest member."""
    earliest = collapsed.members.frame.groupBy("content").agg(
        F.expr("min(struct(published_at, id)) AS original")
    )
    return stage(earliest.select("content", "original.*"))


def _count_earlier_neighbours(
    collapsed: GroupedRecords, symmetric_pairs: DataFrame
) -> DataFrame:
    """Count earlier matches (``n_sources``) for each member of a matched variant, without materializing text pairs.

    Each variant has a ``timeline`` partition of its members in publication order. For each pair of variants, the
    members of the smaller are replicated into the partition of the larger. A replicated row counts the partition's
    own members that precede it, while each of those members counts all preceding rows.
    """
    replications = symmetric_pairs.where(
        "(copies_a, content_a) < (copies_b, content_b)"
    )
    replications = replications.selectExpr(
        "content_b AS timeline", "content_a AS content", "slots_a AS slots"
    )
    replicated_members = expand_to_members(
        replications, collapsed, "", "published_at"
    ).select("timeline", "content", "published_at", "id")
    matched_variants = stage(
        symmetric_pairs.selectExpr("content_a AS content").distinct()
    )
    own_members = lookup_join(
        collapsed.members.frame, matched_variants, ["content"], "left_semi"
    )
    entries = stage(
        replicated_members.union(
            own_members.select("content", "content", "published_at", "id")
        )
    ).frame
    running_counts = with_running_totals(
        entries,
        ["timeline"],
        ["published_at", "id"],
        all_so_far="1",
        hosts_so_far="INT(content = timeline)",
    )
    source_count_agg = F.expr(
        "sum(IF(content = timeline, all_so_far - 1, hosts_so_far)) AS n_sources"
    )
    return running_counts.groupBy("content", "published_at", "id").agg(source_count_agg)
