"""Blocking strategies that generate candidate pairs of variants using only equi-joins.

Each strategy assigns a few block keys to every variant, chosen so that every target pair shares a block.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_materialized_column
from twinsift.functions.scores import min_equal_positions
from twinsift.operators.copies import SearchSides
from twinsift.scaling.bloom import build_bloom_predicate
from twinsift.scaling.frequencies import rarest_tokens
from twinsift.scaling.joins import find_skewed_keys, lookup_join, tiled_join, union_all
from twinsift.scaling.limits import SLAB_BYTES, TILE_SIDE
from twinsift.scaling.staging import Staged, stage, stage_table

# Sets must share this many token blocks. The second costs one extra entry per set and prunes chance collisions.
_MIN_SHARED_BLOCKS = 2

# Long prefixes collide more by chance, so require one extra shared block per this many tokens allowed to be missing.
_SLACK_PER_SHARED_BLOCK = 12

# Subtracted from every required overlap, so floating-point error can only add candidates, never drop them.
_TOLERANCE = 1e-6

# Below this threshold the prefix covers most of the signature and prunes less than LSH banding does.
_MIN_PRUNING_THRESHOLD = 0.5

# For longer signatures, bits from this many leading positions are enough to prune chance collisions.
_MAX_INLINE_BITS = 256

# When prefix filtering is weak, signatures up to this length carry this many hash bits per value.
_SHORT_SIGNATURE, _BITS_PER_POSITION = 64, 7

# A word in more sets than this is only used in two-word block keys. Near duplicates share many more word pairs
# than single words, so the limit is set above the size of a typical duplicate cluster.
_COMMON_WORD = 256

# In a large table, a common word must also occur in one of every N sets, up to a cap. Below that frequency, comparing
# the parity bits of all sets containing the word is cheaper than shuffling their word pairs.
_SETS_PER_COMMON_WORD = 200
_ALWAYS_COMMON_WORD = 32_768

# Number of 64-bit integers in a set's parity bitmap. Each word in the set flips one bit.
_PARITY_WORDS = 2

# Sets with a longer prefix would generate too many word pairs, so they keep single-word block keys.
_LONGEST_COUPLED_PREFIX = 48


@dataclass(frozen=True)
class Blocking:
    """Variants indexed by block key.

    Attributes:
        left: Entries with ``node_a``.
        right: Entries with ``node_b``.
        on: The block key columns, highest cardinality first because Spark sorts fastest that way.
        crowded: The hot blocks (too large for one task), if any.
        condition: SQL predicate that two entries in a block must satisfy to be paired.
        meetings: SQL for the minimum number of blocks that a pair must share.
    """

    left: DataFrame
    right: DataFrame
    on: list[str]
    crowded: Staged | None
    condition: str
    meetings: str = "1"

    def skipping(self, marks: Staged, is_resolved: str) -> "Blocking":
        """Return a copy of this blocking that skips pairs in which both entries are already resolved.

        ``marks`` holds a ``mark`` for some nodes, optionally per block. ``is_resolved`` is a SQL predicate on that
        column, which is null for unmarked entries.
        """

        def assign_lanes(entries: DataFrame, node_col: str, lane_sql: str) -> DataFrame:
            block_cols = [key for key in self.on if key in marks.column_bytes]
            marked = lookup_join(
                entries,
                marks.select(*block_cols, "mark", **{node_col: "node"}),
                [*block_cols, node_col],
                "left",
            )
            return marked.withColumn("lane", F.expr(lane_sql)).drop("mark")

        # Lane 0 joins unresolved left entries to all right entries; lane 1 joins resolved left to unresolved right.
        left = assign_lanes(self.left, "node_a", f"IF({is_resolved}, 1, 0)")
        right = assign_lanes(
            self.right, "node_b", f"explode(IF({is_resolved}, array(0), array(0, 1)))"
        )
        join_keys = [*self.on, "lane"]
        return replace(
            self,
            left=left,
            right=right,
            on=join_keys,
            crowded=find_skewed_keys(left, right, join_keys),
        )


def generate_candidate_pairs(blockings: Sequence[Blocking]) -> DataFrame:
    """Return the distinct pairs (``node_a``, ``node_b``) that share enough blocks in any of the blockings."""
    # Blockings may order a pair differently, so normalize it. Across two tables, the left node is always the greater.
    node_exprs = (
        ("node_a", "node_b")
        if len(blockings) == 1
        else ("greatest(node_a, node_b)", "least(node_a, node_b)")
    )
    collisions = union_all(
        tiled_join(blocking.left, blocking.right, blocking.on, blocking.crowded)
        .where(blocking.condition)
        .selectExpr(
            f"{node_exprs[0]} AS node_a",
            f"{node_exprs[1]} AS node_b",
            f"{blocking.meetings} AS needed",
        )
        for blocking in blockings
    )
    pairs = collisions.groupBy("node_a", "node_b").agg(
        F.expr("count(*) >= min(needed) AS enough")
    )
    return pairs.where("enough").drop("enough")


def block_by_scope(sides: SearchSides) -> Blocking:
    """Pair all variants within each scope. Only needed at a threshold of zero, where unrelated pairs also match."""
    # Derive the constant key from the data, because Spark would plan a nested loop join for a literal.
    return _build_blocking(
        sides,
        sides.variants("copies").selectExpr(
            "node", *sides.scope, "copies > 0 AS block"
        ),
    )


def block_by_bucket(sides: SearchSides) -> Blocking:
    """Pair all variants whose ``bands`` share an LSH bucket."""
    return _build_blocking(sides, _explode_bands(sides.variants("bands")))


def get_bucket_collisions(sides: SearchSides) -> DataFrame:
    """Return one row per pair and shared bucket, with ``band_idx`` and both variants' ``node`` and ``copies``.

    Used to count candidates, which does not require their signatures.
    """
    variants = sides.variants("copies", "bands")
    blocking = _build_blocking(sides, _explode_bands(variants, "band_idx"))
    collisions = tiled_join(
        blocking.left, blocking.right, blocking.on, blocking.crowded
    ).where(blocking.condition)
    return collisions.selectExpr(
        "node_a", "node_b", "copies_a", "copies_b", "band_idx_a AS band_idx"
    )


def block_by_bucket_and_estimate(
    sides: SearchSides, hash_count: int, threshold: float
) -> list[Blocking]:
    """Build blockings covering all pairs that share a bucket and whose estimated similarity reaches ``threshold``.

    With billions of texts, most bucket collisions happen by chance, so each entry carries the lowest bit of each
    signature value. Different bits imply different values, which prunes those pairs before the shuffle.
    """
    bit_cols = {
        f"bits_{start}": F.expr(
            f"aggregate(slice(signature, {start}, 64), 0L, (bits, v) -> (bits << 1) | (v & 1))"
        )
        for start in range(1, min(hash_count, _MAX_INLINE_BITS) + 1, 64)
    }
    variants = (
        sides.variants("signature", "bands").withColumns(bit_cols).drop("signature")
    )
    max_mismatches = hash_count - min_equal_positions(hash_count, threshold)
    if threshold < _MIN_PRUNING_THRESHOLD:
        buckets = _build_blocking(sides, _explode_bands(variants))
        fallbacks = []
    else:
        buckets, *fallbacks = _block_with_skew_fallback(
            sides,
            variants,
            partial(by_estimate, sides, hash_count, threshold),
            max_mismatches,
        )
    hamming_distance = " + ".join(
        f"bit_count({name}_a ^ {name}_b)" for name in bit_cols
    )
    return [
        replace(
            buckets,
            condition=f"{buckets.condition} AND {hamming_distance} <= {max_mismatches}",
        ),
        *fallbacks,
    ]


def block_by_bucket_and_jaccard(sides: SearchSides, threshold: float) -> list[Blocking]:
    """Build blockings covering all pairs that share a bucket and whose Jaccard similarity reaches ``threshold``."""
    if threshold <= 0:
        return [block_by_bucket(sides)]
    return _block_with_skew_fallback(
        sides,
        sides.variants("bands"),
        lambda hot_nodes: block_by_jaccard(sides, threshold, hot_nodes),
    )


def by_estimate(
    sides: SearchSides, hash_count: int, threshold: float, among: Staged | None = None
) -> Blocking:
    """Build a blocking covering all pairs whose similarity, estimated from ``signature``, reaches ``threshold``.

    ``among`` optionally restricts the search to a subset of nodes.

    The signature is split into slices. A matching pair differs in at most ``d`` positions, and so in at most ``d``
    slices. The two sets of indexed slices share all the others, so a set overlap search finds the pair.

    At low thresholds, most colliding pairs agree in only one position. Entries for short signatures then carry a
    few hash bits per value, which prune those pairs before the shuffle.
    """
    if threshold <= 0:
        return block_by_scope(sides)
    max_mismatches = max(hash_count - min_equal_positions(hash_count, threshold), 0)
    width = max(hash_count // (2 * max_mismatches + 1), 1)
    num_slices = math.ceil(hash_count / width)
    variants = _select_variants(sides, "signature", among)
    # Hashing a single 32-bit value to 64 bits would only make the token larger.
    hash_fn = (
        "hash"
        if width == 1 and dict(variants.dtypes)["signature"] == "array<int>"
        else "xxhash64"
    )
    tokens = f"transform(sequence(1, {hash_count}, {width}), at -> {hash_fn}(at, slice(signature, at, {width})))"
    sets = with_materialized_column(variants, "tokens", F.expr(tokens)).withColumn(
        "size", F.lit(num_slices)
    )
    min_overlap = str(num_slices - max_mismatches)
    overlap = _OverlapConstraint(
        1 - max_mismatches / num_slices,
        min_overlap,
        min_overlap,
        min_overlap,
        _unique_pair_predicate(sides),
    )
    if threshold < _MIN_PRUNING_THRESHOLD and hash_count <= _SHORT_SIGNATURE:
        bit_planes = {
            f"plane_{bit}": F.expr(
                f"aggregate(signature, 0L, (bits, v) -> (bits << 1) | ((hash(v) >> {bit}) & 1))"
            )
            for bit in range(_BITS_PER_POSITION)
        }
        mismatch_mask = " | ".join(f"({plane}_a ^ {plane}_b)" for plane in bit_planes)
        condition = (
            f"{overlap.condition} AND bit_count({mismatch_mask}) <= {max_mismatches}"
        )
        sets = sets.withColumns(bit_planes)
        overlap = replace(overlap, condition=condition, carried=tuple(bit_planes))
    return _block_by_overlap(
        sides, sets.drop("signature"), sides.column_bytes("signature"), overlap
    )


def block_by_jaccard(
    sides: SearchSides,
    threshold: float,
    among: Staged | None = None,
    single_words: str | None = None,
) -> Blocking:
    """Build a blocking covering all pairs whose ``shingles`` have a Jaccard similarity of at least ``threshold``.

    ``among`` optionally restricts the search to a subset of nodes.

    ``single_words`` is a SQL predicate for the scopes whose shingles are single words. There, even a text's rarest
    words are common, so a self-join adds a size class to the block key and uses word pairs for very common words.
    Its entries also carry parity bits, which prune most chance collisions before the pairs are shuffled.
    """
    if threshold <= 0:
        return block_by_scope(sides)
    threshold = min(threshold, 1.0)
    share = threshold / (1 + threshold)
    min_pair_overlap = _min_overlap_sql(share, "size_a + size_b")
    min_set_overlap = _min_overlap_sql(threshold, "size")
    if sides.right is None:
        # Put the smaller set on the left. A larger fraction of it must overlap, so its prefix is shorter.
        overlap = _OverlapConstraint(
            threshold,
            min_pair_overlap,
            _min_overlap_sql(2 * share, "size"),
            min_set_overlap,
            "(size_a, node_a) < (size_b, node_b)",
        )
        if single_words is not None:
            overlap = replace(
                overlap, finer=_build_sub_block_keys(single_words, threshold)
            )
    else:
        overlap = _OverlapConstraint(
            threshold, min_pair_overlap, min_set_overlap, min_set_overlap, "TRUE"
        )
    return _block_by_overlap(
        sides,
        _get_shingle_tokens(sides, among),
        sides.column_bytes("shingles"),
        overlap,
    )


def block_by_containment(sides: SearchSides, threshold: float) -> Blocking:
    """Build a blocking covering all pairs where the right set contains at least ``threshold`` of the left set.

    In a self-join, the right set is the larger one.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"containment must be above 0 and at most 1, not {threshold}")
    condition = "size_a < size_b" if sides.right is None else "TRUE"
    overlap = _OverlapConstraint(
        threshold,
        _min_overlap_sql(threshold, "size_a"),
        _min_overlap_sql(threshold, "size"),
        "1",
        condition,
    )
    return _block_by_overlap(
        sides, _get_shingle_tokens(sides), sides.column_bytes("shingles"), overlap
    )


@dataclass(frozen=True)
class _SubBlockKeys:
    """SQL expressions that split single-token blocks into sub-blocks.

    Attributes:
        parities: Parity bitmaps by column name. The Hamming distance between two sets' bitmaps is at most the
            number of tokens in which the sets differ (Sandes et al., 2020).
        coupled: Whether a set's common tokens are indexed as token pairs.
        alone: Whether they are indexed individually, because the set or a potential match does not use token pairs.
        size_class: The size class of a left set.
        fitting_classes: The size classes of all left sets that a right entry could match.
    """

    parities: dict[str, str]
    coupled: str
    alone: str
    size_class: str
    fitting_classes: str


@dataclass(frozen=True)
class _OverlapConstraint:
    """The overlap required for a match: at least a ``threshold`` fraction of a set.

    ``needed`` is SQL for the minimum number of tokens that a pair must share, and ``fewest_left`` and
    ``fewest_right`` are its lower bounds for a set on each side. ``condition`` is a SQL predicate for eligible
    pairs, and may reference the ``carried`` columns of both sets.
    """

    threshold: float
    needed: str
    fewest_left: str
    fewest_right: str
    condition: str
    finer: _SubBlockKeys | None = None
    carried: tuple[str, ...] = ()

    def meetings(self, size: str) -> str:
        """Return SQL for the number of shared tokens that a set's prefix must contain for any match."""
        return f"({_MIN_SHARED_BLOCKS} + floor({(1 - self.threshold) / _SLACK_PER_SHARED_BLOCK}D * {size}))"


def _block_by_overlap(
    sides: SearchSides, sets: DataFrame, set_bytes: int, overlap: _OverlapConstraint
) -> Blocking:
    """Apply prefix and positional filtering (Chaudhuri et al., 2006; Xiao et al., 2008; Wang et al., 2012).

    Under a global token order, the rest of two sets' overlap comes after their first shared token, so a set only
    needs entries for tokens that are followed by enough others. Ordering rarest first keeps frequent tokens out of
    almost every prefix. Tokens that occur in no potential match are dropped up front.
    """
    join_keys, tile_side = ["token", *sides.scope], TILE_SIDE.of(sets)
    is_left, is_right = _side_predicates(sides)
    min_overlap = f"least(IF({is_left}, {overlap.fewest_left}, NULL), IF({is_right}, {overlap.fewest_right}, NULL))"
    sets = sets.withColumn(
        "skipped", F.expr(f"greatest({min_overlap} - {overlap.meetings('size')}, 0)")
    )
    parities = overlap.finer.parities if overlap.finer else {}
    sets = sets.selectExpr(
        "*", *(f"{bits} AS {name}" for name, bits in parities.items())
    )
    prefixes = stage_table(
        rarest_tokens(sets, set_bytes, sides.scope, across=sides.right is not None),
        may_crowd=f"sum(size(filter(frequencies, each -> each > {tile_side}))) > {tile_side}",
    )

    # Upper bound on the overlap if this token is among the first that a pair shares.
    max_overlap = F.expr(
        f"INT(least(size, skipped + place + {overlap.meetings('size')}))"
    )
    entries = prefixes.frame.selectExpr("*", "posexplode(tokens) AS (place, token)")
    entries = entries.withColumns(
        {"frequency": F.expr("frequencies[place]"), "reach": max_overlap}
    )
    left = entries.where(f"{is_left} AND reach >= {overlap.fewest_left}")
    right = entries.where(f"{is_right} AND reach >= {overlap.fewest_right}")
    is_frequent = f"frequency > {tile_side}"
    min_shared_blocks = (
        f"least({overlap.meetings('least(size_a, size_b)')}, {overlap.needed})"
    )
    condition = f"{overlap.condition} AND least(reach_a, reach_b) >= {overlap.needed}"
    if overlap.finer:
        hamming_distance = " + ".join(
            f"bit_count({name}_a ^ {name}_b)" for name in parities
        )
        condition += (
            f" AND {hamming_distance} <= size_a + size_b - 2 * {overlap.needed}"
        )
        scaled_cutoff = min(
            sides.left.variants.rows // _SETS_PER_COMMON_WORD, _ALWAYS_COMMON_WORD
        )
        partner_tokens = F.expr(
            _partner_tokens_sql(
                overlap, max(min(tile_side, _COMMON_WORD), scaled_cutoff)
            )
        )
        left, right = (
            side.withColumn("mate", F.explode(partner_tokens)) for side in (left, right)
        )
        left = left.withColumn("size_class", F.expr(overlap.finer.size_class))
        right = right.withColumn(
            "size_class", F.explode(F.expr(overlap.finer.fitting_classes))
        )
        join_keys, min_shared_blocks = [
            "mate",
            *join_keys,
            "size_class",
        ], f"IF(mate = token, {min_shared_blocks}, 1)"

    hot_keys = None
    if prefixes.measures["may_crowd"]:
        hot_keys = find_skewed_keys(
            left.where(is_frequent), right.where(is_frequent), join_keys
        )
    payload_cols = ("node", "size", "reach", *parities, *overlap.carried)
    left, right = (
        side.selectExpr(
            *join_keys, *(f"{name} AS {name}{suffix}" for name in payload_cols)
        )
        for side, suffix in ((left, "_a"), (right, "_b"))
    )
    return Blocking(left, right, join_keys, hot_keys, condition, min_shared_blocks)


def _build_sub_block_keys(in_scope: str, threshold: float) -> _SubBlockKeys:
    """Build sub-block keys for rows matching ``in_scope``, in a Jaccard search where the left set is the smaller."""

    def size_class_sql(size: str) -> str:
        return f"IF({in_scope}, floor(log({1 + max(1 - threshold, 0.1) * 2}D, greatest({size}, 1))), 0)"

    def parity_sql(word_idx: int) -> str:
        bit_mask = f"IF(pmod(hash(each) >> 6, {_PARITY_WORDS}) = {word_idx}, shiftleft(1L, hash(each) & 63), 0L)"
        return f"IF({in_scope}, aggregate(tokens, 0L, (bits, each) -> bits ^ {bit_mask}), 0L)"

    max_paired_size = _LONGEST_COUPLED_PREFIX / max(1 - threshold, _TOLERANCE)
    max_left_size = (
        f"least(size, reach * {(1 + threshold) / threshold}D - size + {_TOLERANCE}D)"
    )
    return _SubBlockKeys(
        parities={
            f"parity_{word_idx}": parity_sql(word_idx)
            for word_idx in range(_PARITY_WORDS)
        },
        coupled=f"{in_scope} AND size <= {max_paired_size}D",
        alone=f"NOT ({in_scope}) OR size >= {threshold * max_paired_size - 1}D",
        size_class=size_class_sql("size"),
        fitting_classes=f"sequence({size_class_sql(_min_overlap_sql(threshold, 'size'))}, {size_class_sql(max_left_size)})",
    )


def _partner_tokens_sql(overlap: _OverlapConstraint, frequency_cutoff: int) -> str:
    """Return SQL for the tokens that complete an entry's block keys: its own token, or each rarer one in its prefix.

    If the second token shared by two sets is rare, so is the first, and the sets collide on each. If it is common,
    they collide on the token pair, which very few other sets have. Sets that need only one shared token must
    collide on that token alone.
    """
    paired_tokens = f"IF(frequency > {frequency_cutoff} AND {overlap.finer.coupled}, slice(tokens, place + 2, size(tokens)), array())"
    use_single_token = f"frequency <= {frequency_cutoff} OR {overlap.fewest_right} < {_MIN_SHARED_BLOCKS} OR {overlap.finer.alone}"
    return f"concat({paired_tokens}, IF({use_single_token}, array(token), array()))"


def _block_with_skew_fallback(
    sides: SearchSides,
    variants: DataFrame,
    block_by_score: Callable[[Staged], Blocking],
    max_mismatches: int | None = None,
) -> list[Blocking]:
    """Block by LSH bucket, falling back to ``block_by_score`` for variants in hot buckets.

    Boilerplate fills some buckets with unrelated texts. The fallback finds their matches using each text's rarest
    values, without generating all pairs. ``max_mismatches`` is the maximum number of bands in which a match can
    differ, if there is such a bound.
    """
    if sides.column_bytes("bands") > SLAB_BYTES.of(variants):
        buckets, hot_nodes = _block_shared_buckets(sides, variants, max_mismatches)
    else:
        buckets, hot_nodes = _block_non_hot_buckets(sides, variants)
    return [buckets] if hot_nodes is None else [buckets, block_by_score(hot_nodes)]


def _block_non_hot_buckets(
    sides: SearchSides, variants: DataFrame
) -> tuple[Blocking, Staged | None]:
    """Return a blocking that excludes hot buckets, and the nodes in those buckets (``None`` if there are none)."""
    buckets = _build_blocking(sides, _explode_bands(variants))
    if buckets.crowded is None:
        return buckets, None
    hot_keys = buckets.crowded.select(*buckets.on)
    left, right = (
        lookup_join(entries, hot_keys, buckets.on, "left_anti")
        for entries in (buckets.left, buckets.right)
    )
    hot_entries = lookup_join(
        _explode_bands(sides.variants("bands")), hot_keys, buckets.on, "left_semi"
    )
    return replace(buckets, left=left, right=right, crowded=None), stage(
        hot_entries.select("node").distinct()
    )


def _block_shared_buckets(
    sides: SearchSides, variants: DataFrame, max_mismatches: int | None
) -> tuple[Blocking, Staged | None]:
    """Like ``_block_non_hot_buckets``, but also drop buckets with no pairs, which are the majority in a large table.

    Buckets are counted in packed form, so only entries with a collision are exploded into rows. When a match must
    share ``k`` buckets, each variant also skips its ``k - 1`` largest, where boilerplate concentrates. The smallest
    bucket shared by a match is never among those skipped.
    """
    hash_fn = "hash" if dict(variants.dtypes)["bands"] == "array<int>" else "xxhash64"
    tokens = F.expr(
        f"transform(bands, (band_hash, band_idx) -> {hash_fn}(band_idx, band_hash))"
    )
    skipped = (
        "0"
        if max_mismatches is None
        else f"greatest(size(bands) - {max_mismatches + 1}, 0)"
    )
    sets = (
        with_materialized_column(variants, "tokens", tokens)
        .withColumn("skipped", F.expr(skipped))
        .drop("bands")
    )
    tile_side = TILE_SIDE.of(variants)
    in_hot_bucket = f"array_max(frequencies) > {tile_side}"
    shared = stage_table(
        rarest_tokens(
            sets,
            sides.column_bytes("bands"),
            sides.scope,
            across=sides.right is not None,
        ),
        in_crowd=f"count(IF({in_hot_bucket}, 1, NULL))",
    )
    exploded = shared.frame.selectExpr(
        "*", "inline(arrays_zip(tokens, frequencies)) AS (block, frequency)"
    )
    entries = exploded.where(f"frequency <= {tile_side}").select(
        *variants.drop("bands").columns, "block"
    )
    hot_nodes = (
        stage(shared.frame.where(in_hot_bucket).select("node"))
        if shared.measures["in_crowd"]
        else None
    )
    return _build_blocking(sides, entries, may_crowd=False), hot_nodes


def _select_variants(
    sides: SearchSides, column: str, among: Staged | None
) -> DataFrame:
    variants = sides.variants(column)
    if among is None:
        return variants
    if among.fits_broadcast or sides.column_bytes(column) <= SLAB_BYTES.of(variants):
        return lookup_join(variants, among, ["node"], "left_semi", skewed=False)
    # The Bloom filter keeps most other variants out of the shuffle. Stage the result so later steps do not rejoin.
    prefiltered = variants.where(build_bloom_predicate(among, "node", F.col("node")))
    return stage_table(
        lookup_join(prefiltered, among, ["node"], "left_semi", skewed=False)
    ).frame


def _get_shingle_tokens(sides: SearchSides, among: Staged | None = None) -> DataFrame:
    variants = _select_variants(sides, "shingles", among)
    is_hashed = dict(variants.dtypes)["shingles"] in ("array<int>", "array<bigint>")
    tokens = "shingles" if is_hashed else "transform(shingles, each -> xxhash64(each))"
    sets = variants.selectExpr(
        "node", *sides.scope, "size(shingles) AS size", f"{tokens} AS tokens"
    )
    if (
        sides.right is None
        or sides.right.variants.fits_broadcast
        or not sides.left.variants.fits_broadcast
    ):
        return sets
    # When matching a small batch against a large archive, shuffle only the shingles that occur in the batch.
    batch_tokens = stage(
        sets.where("node >= 0").selectExpr("explode(tokens) AS token").distinct()
    )
    if not batch_tokens.fits_broadcast:
        return sets
    shared = lookup_join(
        sets.withColumn("token", F.explode("tokens")),
        batch_tokens,
        ["token"],
        "left_semi",
    )
    return shared.groupBy("node", *sides.scope, "size").agg(
        F.collect_list("token").alias("tokens")
    )


def _explode_bands(variants: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per band, hashing its bucket into one ``block`` column, which sorts much faster than two."""
    exploded = variants.selectExpr("*", "posexplode(bands) AS (band_idx, band_hash)")
    return exploded.select(
        *variants.drop("bands").columns,
        *extra_cols,
        F.xxhash64("band_idx", "band_hash").alias("block"),
    )


def _build_blocking(
    sides: SearchSides, entries: DataFrame, *, may_crowd: bool = True
) -> Blocking:
    join_keys = ["block", *sides.scope]
    left, right = (
        (entries, entries)
        if sides.right is None
        else map(entries.where, _side_predicates(sides))
    )
    renamed = (
        side.toDF(
            *(name if name in join_keys else name + suffix for name in entries.columns)
        )
        for side, suffix in ((left, "_a"), (right, "_b"))
    )
    may_crowd &= max(
        sides.left.variants.rows, (sides.right or sides.left).variants.rows
    ) > TILE_SIDE.of(entries)
    return Blocking(
        *renamed,
        join_keys,
        find_skewed_keys(left, right, join_keys) if may_crowd else None,
        _unique_pair_predicate(sides),
    )


def _side_predicates(sides: SearchSides) -> tuple[str, str]:
    return ("TRUE", "TRUE") if sides.right is None else ("node >= 0", "node < 0")


def _unique_pair_predicate(sides: SearchSides) -> str:
    return "node_a < node_b" if sides.right is None else "TRUE"


def _min_overlap_sql(share: float, size: str) -> str:
    """Return SQL for the minimum number of tokens needed to cover the fraction ``share`` of ``size``."""
    return f"ceil({share}D * ({size}) - {_TOLERANCE}D)"
