"""Transformations shared by the text analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.operators.copies import GroupedRecords, collapse
from twinsift.operators.records import shingle_sets, tokenize, unique_records
from twinsift.operators.signatures import signatures
from twinsift.settings import Settings


def tokenize_texts(texts: DataFrame, settings: Settings) -> DataFrame:
    """Tokenize each text, replacing its body with ``words`` and ``n_words``."""
    return tokenize(texts, sep=settings.separator, regex=settings.regex)


def parse_unique_records(
    lines: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Parse corpus file lines and deduplicate them by id using ``unique_records``."""
    return unique_records(
        lines, settings.shingle_size, settings.separator, scope, regex=settings.regex
    )


def build_shingle_sets(
    texts: DataFrame, settings: Settings, *keep_cols: str
) -> DataFrame:
    """Return ``id``, ``keep_cols`` and ``shingles`` for texts that are long enough to compare."""
    return shingle_sets(
        tokenize_texts(texts, settings),
        settings.shingle_size,
        *keep_cols,
        run_hash=settings.run_hash,
    )


def build_signatures(
    texts: DataFrame, settings: Settings, *keep_cols: str
) -> DataFrame:
    """Return ``id``, ``keep_cols`` and ``signature`` for texts that are long enough to compare."""
    return signatures(build_shingle_sets(texts, settings, *keep_cols), settings.family)


def collapse_duplicate_texts(
    texts: DataFrame, settings: Settings, *keep_cols: str
) -> GroupedRecords:
    """Group texts with identical shingle sets into variants, dropping texts that are too short to compare."""
    return collapse(build_shingle_sets(texts, settings, *keep_cols), "shingles")


def symmetrize_pairs(
    pairs: DataFrame, paired_cols: list[str], *shared_cols: str
) -> DataFrame:
    """Emit each variant pair in both directions by swapping the ``_a`` and ``_b`` values of ``paired_cols``.

    ``shared_cols`` are passed through unchanged. Self-pairs are emitted once.
    """

    def build_struct_sql(left_suffix: str, right_suffix: str) -> str:
        return (
            "named_struct("
            + ", ".join(
                f"'{name}_a', {name}{left_suffix}, '{name}_b', {name}{right_suffix}"
                for name in paired_cols
            )
            + ")"
        )

    directions_sql = f"slice(array({build_struct_sql('_a', '_b')}, {build_struct_sql('_b', '_a')}), 1, IF(node_a = node_b, 1, 2))"
    return pairs.selectExpr(f"inline({directions_sql})", *shared_cols)


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Run a global aggregation and return one row per struct in ``agg_structs``, even if ``df`` is empty."""
    return df.agg(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))
