"""DataFrame helpers that avoid name collisions between internal columns and the caller's columns."""

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_materialized_column
from twinsift.llm.kernels.texts import CHUNK_SIZE, iter_chunk_slices, release_memory
from twinsift.scaling.bloom import build_bloom_predicate
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import Staged


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def to_valid_utf8(col_name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def row_key(*col_names: str) -> Column:
    """Hash the given columns to a 128-bit key. Unlike an id it is never null, and unlike text it is cheap to shuffle."""
    return F.struct(
        F.xxhash64(*col_names).alias("high"),
        F.xxhash64(F.lit(1), *col_names).alias("low"),
    )


def apply_in_chunks(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    values: Column,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``kernel``, which maps an Arrow array to another of the same length, as an Arrow UDF.

    Each call receives about ``chunk_size`` bytes or list elements, regardless of the session's Arrow batch size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch, chunk_size):
                yield kernel(batch[chunk_slice])
            release_memory()

    return F.arrow_udf(apply, result_type)(values)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once per row regardless of how its fields are used."""
    temp_col = unused_column_name(df, "_fields")
    struct_df = with_materialized_column(df, temp_col, struct_expr)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def keyed(df: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its ``key``. Use ``select("row.*")`` to unpack it."""
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def sparse_lookup(df: DataFrame, lookup: Staged) -> DataFrame:
    """Left join on ``key`` when few rows are expected to match.

    Rows rejected by the Bloom filter skip the shuffle, but the input may be scanned twice.
    """
    if lookup.fits_broadcast:
        return lookup_join(df, lookup, ["key"], "left")
    may_match = build_bloom_predicate(lookup, "key", F.col("key"))
    joined_df = lookup_join(df.where(may_match), lookup, ["key"], "left", skewed=False)
    return joined_df.unionByName(df.where(~may_match), allowMissingColumns=True)
