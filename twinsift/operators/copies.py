"""Group exact duplicates so that each distinct text is compared only once.

Records with identical content form one *variant*. Searches pair variants rather than records. Counts and groups
are derived from variant sizes; only jobs that output record pairs expand variants back to records.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.hashing import fingerprint
from twinsift.scaling.joins import lookup_join, lookup_join_pairs
from twinsift.scaling.limits import TILE_SIDE, get_task_count
from twinsift.scaling.staging import Staged, stage_table

# SQL for the number of unordered record pairs that a variant pair represents in a self-join.
RECORD_PAIR_COUNT_SQL = (
    "IF(node_a = node_b, copies_a * (copies_a - 1) DIV 2, copies_a * copies_b)"
)

# A variant's members are hashed into this many slots, which salt the joins that expand it to records.
_NUM_SLOTS = 1024

_IDENTITY_COLUMNS = ("node", "content", "copies", "first_id", "slots")


@dataclass(frozen=True)
class GroupedRecords:
    """A table of records, grouped into variants.

    Attributes:
        members: One row per record: ``id``, its other columns, its variant's ``content`` and its salt ``slot``.
        variants: One row per variant: the fingerprint ``content``, a compact surrogate key ``node`` used in
            shuffles, the record count ``copies``, the minimum id ``first_id``, the occupied salt ``slots``, and
            the columns to compare.
        scope: Columns that must match for two records to be compared.
    """

    members: Staged
    variants: Staged
    scope: tuple[str, ...]

    def members_with(self, *columns: str) -> DataFrame:
        """Join the given variant columns onto each record."""
        return lookup_join(
            self.members.frame, self.variants.select("content", *columns), ["content"]
        )


def collapse(
    records: DataFrame,
    *key_cols: str,
    scope: Sequence[str] = (),
    **derived_cols: Column,
) -> GroupedRecords:
    """Group records into variants by ``key_cols`` and ``scope``.

    The ``derived_cols`` are added in order, and are computed once per variant instead of once per record.
    """
    variant_cols = [*scope, *key_cols]
    member_cols = [
        *(name for name in records.columns if name not in variant_cols),
        "slot",
    ]
    salt = F.expr(f"CAST(pmod(xxhash64(id), {_NUM_SLOTS}) AS INT)")
    keyed = records.withColumns({"content": fingerprint(*variant_cols), "slot": salt})
    # Each record is shuffled twice: as a member row without the variant columns, and as input to its variant's
    # aggregate. This scans the input once and stores the variant columns once per variant.
    exploded = keyed.withColumn(
        "member", F.explode(F.array(F.struct(*member_cols), F.lit(None)))
    )
    aggregated = exploded.groupBy("content", "member").agg(
        F.expr("count(*) AS copies"),
        F.expr("min(id) FILTER (WHERE member IS NULL) AS first_id"),
        F.expr("collect_set(slot) FILTER (WHERE member IS NULL) AS slots"),
        *(
            F.expr(f"first({name}) FILTER (WHERE member IS NULL) AS {name}")
            for name in variant_cols
        ),
    )
    for name, column in derived_cols.items():
        aggregated = aggregated.withColumn(name, column)
    staged = stage_table(
        aggregated.select(
            "*", "member.*", F.monotonically_increasing_id().alias("node")
        ).drop("member"),
        members="count(slot)",
        most_copies="zeroifnull(max(copies))",
        copy_pairs="zeroifnull(sum(DOUBLE(copies) * (copies - 1)))",
    )
    members = replace(
        staged,
        frame=staged.frame.where("slot IS NOT NULL"),
        rows=staged.measures["members"],
    )
    variants = replace(
        staged,
        frame=staged.frame.where("slot IS NULL"),
        rows=staged.rows - members.rows,
    )
    return GroupedRecords(
        members.select(*member_cols, "content"),
        variants.select(*_IDENTITY_COLUMNS, *variant_cols, *derived_cols),
        tuple(scope),
    )


def expand_to_members(
    df: DataFrame, grouped: GroupedRecords, suffix: str, *columns: str
) -> DataFrame:
    """Expand each row to one row per member of its variant, adding the member's ``id`` and the given ``columns``.

    Input rows identify their variant by ``content`` and ``slots``. All of these column names end in ``suffix``.
    """
    content_col = f"content{suffix}"
    slot_col = f"slot{suffix}"
    slots_col = f"slots{suffix}"
    members = grouped.members.select("content", "slot", "id", *columns).suffixed(suffix)
    if members.fits_broadcast and grouped.variants.measures[
        "most_copies"
    ] <= TILE_SIDE.of(df):
        return df.join(F.broadcast(members.frame), content_col).drop(
            slot_col, slots_col
        )
    num_partitions = get_task_count(
        df, grouped.variants.measures["copy_pairs"] + members.rows
    )
    salted = (
        df.withColumn(slot_col, F.explode(slots_col))
        .drop(slots_col)
        .repartition(num_partitions, content_col, slot_col)
    )
    return salted.join(
        members.frame.repartition(num_partitions, content_col, slot_col).hint("merge"),
        [content_col, slot_col],
    ).drop(slot_col)


@dataclass(frozen=True)
class SearchSides:
    """The inputs to a search: ``left`` variants are compared with ``right``, or with each other in a self-join."""

    left: GroupedRecords
    right: GroupedRecords | None = None

    @property
    def scope(self) -> tuple[str, ...]:
        """The columns that must match between the two variants of a pair."""
        return self.left.scope

    def variants(self, *columns: str) -> DataFrame:
        """Return ``node``, the scope and the given columns for all variants. Right-side node ids are negative."""
        output_cols = ("node", *self.scope, *columns)
        left = self.left.variants.frame.select(*output_cols)
        return (
            left
            if self.right is None
            else left.union(self._right_variants(*output_cols).frame)
        )

    def column_bytes(self, column: str) -> int:
        """Return the in-memory size of a column across all variants."""
        return sum(
            side.variants.column_bytes[column]
            for side in (self.left, self.right)
            if side is not None
        )

    def pair_up(
        self, candidates: DataFrame, *columns: str, distinct: bool = False
    ) -> DataFrame:
        """Join both variants' identity columns and the given columns onto each candidate (``node_a``, ``node_b``).

        In a self-join, each variant with duplicates is also paired with itself. Set ``distinct`` to reduce
        shuffle size when the candidates are unique and contain no self-pairs.
        """
        if self.right is None:
            candidates = candidates.union(
                self.left.variants.frame.where("copies > 1").select("node", "node")
            )
        side_a = self.left.variants.select(*_IDENTITY_COLUMNS, *self.scope, *columns)
        side_b = (
            side_a
            if self.right is None and not self.scope
            else self._right_variants(*_IDENTITY_COLUMNS, *columns)
        )
        pairs = lookup_join_pairs(candidates, side_a, side_b, "node", distinct=distinct)
        return pairs.withColumnsRenamed({f"{name}_a": name for name in self.scope})

    def expand(
        self, pairs: DataFrame, *columns: str, ordered: bool = False
    ) -> DataFrame:
        """Expand variant pairs to record pairs with the scope, ``id_a``, ``id_b`` and the given columns.

        For two-table joins or ``ordered`` pairs, ``id_a`` comes from variant a. Otherwise ``id_a < id_b``.
        """
        record_pairs = self.members(pairs, *columns)
        if ordered or self.right is not None:
            return record_pairs.select(*self.scope, "id_a", "id_b", *columns)
        unique_pairs = record_pairs.where("content_a != content_b OR id_a < id_b")
        return unique_pairs.selectExpr(
            *self.scope,
            "least(id_a, id_b) AS id_a",
            "greatest(id_a, id_b) AS id_b",
            *columns,
        )

    def members(
        self,
        pairs: DataFrame,
        *columns: str,
        of_left: Sequence[str] = (),
        of_right: Sequence[str] = (),
    ) -> DataFrame:
        """Return the cross product of each variant pair's members, with the given pair and member columns."""
        projected = pairs.select(
            *self.scope, "content_a", "slots_a", "content_b", "slots_b", *columns
        )
        return expand_to_members(
            expand_to_members(projected, self.left, "_a", *of_left),
            self.right or self.left,
            "_b",
            *of_right,
        )

    def _right_variants(self, *columns: str) -> Staged:
        if self.right is None:
            return self.left.variants.select(*columns)
        variants = self.right.variants.select(*columns)
        return replace(
            variants, frame=variants.frame.withColumn("node", F.expr("-1 - node"))
        )
