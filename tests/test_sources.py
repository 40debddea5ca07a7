"""Tests for file sources and output stores."""

import gzip

import pytest

from tests.support import frame, collect_sorted_rows, shuffled_rows
from twinsift import Store
from twinsift.sources.store import newest_rows
from twinsift.sources.tables import read_table

ROWS_SCHEMA = "key string, value int"


def write_to_store(store, write_method, rows, **properties):
    with write_method(store, **properties) as transaction:
        transaction.write("table", frame(store.spark, ROWS_SCHEMA, rows))


def test_commits_support_append_upsert_and_replace(spark, tmp_path):
    writer = Store(spark, tmp_path)
    reader = Store(spark, tmp_path)
    write_to_store(writer, Store.append, [("a", 1), ("b", 1)], size=3)
    assert reader.properties == {"size": 3}
    write_to_store(writer, Store.append, [("a", 2)], batch=1)
    assert collect_sorted_rows(reader.read("table")) == [("a", 1), ("a", 2), ("b", 1)]
    assert collect_sorted_rows(newest_rows(reader.history("table"), ["key"])) == [
        ("a", 2),
        ("b", 1),
    ]
    assert reader.properties == {"size": 3, "batch": 1}

    write_to_store(writer, Store.replace, [("c", 3)])
    for store in (reader, Store(spark, tmp_path)):
        assert (
            collect_sorted_rows(store.read("table")),
            store.properties,
            len(store.superseded()),
        ) == ([("c", 3)], {}, 2)


def test_failed_write_preserves_last_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    write_to_store(store, Store.replace, [("a", 1)])
    with pytest.raises(RuntimeError), store.replace() as transaction:
        transaction.write("table", frame(spark, ROWS_SCHEMA, [("b", 2)]))
        raise RuntimeError
    assert collect_sorted_rows(store.read("table")) == [("a", 1)]
    assert store.superseded() == [transaction.path("table")]


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(spark, tmp_path).append():
        write_to_store(Store(spark, tmp_path), Store.append, [("a", 1)])
    assert collect_sorted_rows(Store(spark, tmp_path).read("table")) == [("a", 1)]


def test_reading_empty_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path).read("table")


@pytest.mark.parametrize(("files", "shuffled"), [(1, 600), (6, 0)])
def test_table_is_repartitioned_only_if_it_has_too_few_files(
    spark, tmp_path, files, shuffled
):
    documents_df = spark.range(600, numPartitions=files).selectExpr(
        "id AS doc_id", "STRING(id) AS text"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = read_table(spark, str(tmp_path), "documents", spread=True)
    assert collect_sorted_rows(result_df) == [(n, str(n)) for n in range(600)]
    assert shuffled_rows(result_df) == shuffled
    assert result_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
