import random
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_clashing_columns_preserved,
    get_query_plan,
    with_clashing_columns,
)
from tests.support import frame, sort_rows, new_session, collect_sorted_rows
from twinsift.llm.sharding import shard_records, write_shards

RECORDS_SCHEMA = "source string, number bigint, weight bigint"


def create_sharded_df(spark, records, shards, **options):
    return shard_records(
        frame(spark, RECORDS_SCHEMA, records),
        shards,
        ["source", "number"],
        F.col("weight"),
        **options
    )


def brute_force_shards(records, shards):
    """Assign each group of equal keys to the shard containing its midpoint by cumulative size."""
    total_size = sum(max(size or 1, 1) for *_, size in records)
    offset = 0
    shard_counts = Counter()
    assignments = []
    for _, group in groupby(sort_rows(records), key=lambda record: record[:2]):
        group = list(group)
        group_size = sum(max(size or 1, 1) for *_, size in group)
        shard = (2 * offset + group_size) * shards // (2 * total_size)
        assignments += [
            (*record, shard, shard_counts[shard] + i) for i, record in enumerate(group)
        ]
        offset, shard_counts[shard] = offset + group_size, shard_counts[shard] + len(
            group
        )
    return sort_rows(assignments)


def generate_skewed_records(count):
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "a", 'é"\\', "", None], weights=[6, 1, 1, 1, 1], k=count
    )
    return [
        (source, number, int(20 * rng.paretovariate(1.5)))
        for number, source in enumerate(sources)
    ]


@pytest.mark.parametrize("sample_size", [16, 8192])
def test_shard_assignment_is_independent_of_sample_size(spark, sample_size):
    records = generate_skewed_records(3000)
    actual = collect_sorted_rows(
        create_sharded_df(spark, records, 7, sample_size=sample_size)
    )
    assert actual == brute_force_shards(records, 7)
    sizes = [size for *_, size in records]
    for shard in range(7):
        assert abs(
            sum(row[2] for row in actual if row[3] == shard) - sum(sizes) / 7
        ) <= max(sizes)


def test_handles_nulls_duplicates_and_record_larger_than_shard(spark):
    records = [
        *generate_skewed_records(40),
        (None, None, None),
        ("a", None, -5),
        ("b", 1, 10**12),
        *[("c", 1, 30)] * 50,
    ]
    assert collect_sorted_rows(
        create_sharded_df(spark, records, 5)
    ) == brute_force_shards(records, 5)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_records_than_shards(spark, count):
    assert collect_sorted_rows(
        create_sharded_df(spark, generate_skewed_records(count), 40)
    ) == brute_force_shards(generate_skewed_records(count), 40)


def test_large_shard_and_many_small_records_are_balanced_across_partitions(
    spark, tmp_path, capsys
):
    session = new_session(spark, {"spark.sql.shuffle.partitions": "12"})
    records = [("empty", number, 1) for number in range(1000)] + [
        ("full", number, 5000) for number in range(2000)
    ]
    sharded_df = create_sharded_df(session, records, 2)
    assert get_query_plan(sharded_df, capsys).count("Exchange") == 1
    assert (
        max(
            row["count"]
            for row in sharded_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 2 * 3000 / 12
    )

    assert collect_sorted_rows(
        write_shards(sharded_df, str(tmp_path / "out")).select(sharded_df.columns)
    ) == brute_force_shards(records, 2)
    files = sorted(tmp_path.glob("out/shard=0/part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_preserves_other_columns(spark):
    records_df = with_clashing_columns(
        frame(spark, "n int, shard string", [(1, "old"), (2, "old")])
    )
    sharded_df = shard_records(records_df, 2, ["n"], F.lit(1))
    assert_clashing_columns_preserved(sharded_df)
    assert collect_sorted_rows(sharded_df.select("n", "shard", "slot")) == [
        (1, 0, 0),
        (2, 1, 0),
    ]


def test_rejects_unsupported_key_type(spark):
    with pytest.raises(TypeError, match="whole numbers and strings"):
        shard_records(spark.range(3), 2, [F.current_timestamp()], F.lit(1))
