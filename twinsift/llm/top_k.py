"""Exact top-k inner product search using one ball tree per vector shard.

Shards are searched in rounds of increasing size. Each query's current kth score becomes a lower bound for the next
round, where it prunes the trees from the root down and only the few rows that beat it are returned. Queries are
shuffled in blocks of bounded size, so neither side is ever broadcast.
"""

import math
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_materialized_column
from twinsift.llm.kernels.ball_tree import search_shard
from twinsift.scaling.limits import get_task_count
from twinsift.scaling.ordering import top_n_per_group
from twinsift.scaling.staging import Staged, stage, stage_table
from twinsift.validation import require_positive

# Cumulative fraction of shards searched after each round.
_SEARCH_ROUND_FRACTIONS = (1 / 64, 1 / 8, 1)

# Per-row overhead used for task sizing, measured in vector components.
_ROW_OVERHEAD = 16


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    components_per_task: int = 2**21,
    leaf_size: int = 128,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, as ``query_id``, one-based ``rank``, id and ``score``.

    The score is the inner product and must fit in 64 bits. Ties are broken by ascending id, and a vector with the same
    id as the query is excluded. In both inputs, rows with a null id, vector or component are dropped, duplicate ids
    keep the minimum vector, short vectors are zero-padded, and other columns are ignored. If either input is empty,
    the result is empty.

    Args:
        vectors: The candidates, with an integer id and an integer array such as the output of ``quantize_vector``.
        queries: The query vectors, with the same schema.
        k: The maximum number of results per query.
        id_col: The id column of both tables.
        vector_col: The vector column of both tables.
        components_per_task: The approximate limit on vector components per shard or query block.
        leaf_size: The maximum number of vectors in a ball tree leaf.
    """
    require_positive(k=k, components_per_task=components_per_task, leaf_size=leaf_size)
    candidates, valid_queries = (
        _stage_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(candidates.measures["components"] / components_per_task), num_cores
    )
    num_blocks = max(
        math.ceil(
            (
                valid_queries.measures["components"]
                + valid_queries.rows * (k + leaf_size)
            )
            / components_per_task
        ),
        1,
    )
    sharded_df = candidates.frame.withColumn(
        "shard", F.pmod(F.xxhash64("id"), num_shards)
    )
    query_blocks_df = valid_queries.frame.withColumn(
        "block", F.pmod(F.xxhash64("id"), num_blocks)
    )

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return search_shard(shard, query_block, k, leaf_size)

    top_k_df = valid_queries.frame.limit(0).selectExpr(
        "id AS query_id", "id", "0L AS score", "0 AS place"
    )
    for start, end in pairwise(
        sorted(
            {
                0,
                *(
                    math.ceil(num_shards * fraction)
                    for fraction in _SEARCH_ROUND_FRACTIONS
                ),
            }
        )
    ):
        lower_bounds_df = top_k_df.where(f"place = {k}").selectExpr(
            "query_id AS id", "score AS floor_score", "id AS floor_id"
        )
        round_shards_df = sharded_df.where(f"shard >= {start} AND shard < {end}")
        cogroup_inputs = (
            round_shards_df.withColumn(
                "block", F.expr(f"explode(sequence(0L, {num_blocks - 1}))")
            ),
            query_blocks_df.join(lower_bounds_df, "id", "left").withColumn(
                "shard", F.expr(f"explode(sequence({start}L, {end - 1}))")
            ),
        )
        num_tasks = max(
            get_task_count(vectors), min((end - start) * num_blocks, 64 * num_cores)
        )
        left, right = (
            df.repartition(num_tasks, "shard", "block").groupBy("shard", "block")
            for df in cogroup_inputs
        )
        matches_df = left.cogroup(right).applyInArrow(
            search, "query_id bigint, id bigint, score bigint"
        )
        top_k_df = stage(
            top_n_per_group(
                matches_df.union(top_k_df.drop("place")),
                ["query_id"],
                [F.desc("score"), "id"],
                k,
            )
        ).frame
    return top_k_df.select(
        "query_id", F.col("place").alias("rank"), F.col("id").alias(id_col), "score"
    )


def _stage_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> Staged:
    projected_df = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    typed_df = with_materialized_column(
        projected_df, "vector", F.col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduped_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return stage_table(
        deduped_df, components=f"zeroifnull(sum(size(vector) + {_ROW_OVERHEAD}))"
    )
