"""Tests for the built-in queries and the pipeline, using the sample corpus and empty tables."""

import hashlib
import inspect
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    assert_clashing_columns_preserved,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, frame, new_session
from twinsift.llm import queries
from twinsift.llm.sql import get_query_sql
from twinsift.llm.tables import SCHEMAS, get_sentencepiece_model_path

QUERIES = {"pipeline": corpus_pipeline.run} | {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def run_all_queries(spark, data_dir):
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query: query(spark, data_dir).collect(), query)
            for name, query in QUERIES.items()
        }


@pytest.fixture(scope="module")
def on_samples(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def on_no_rows(spark, tmp_path_factory):
    return run_all_queries(spark, write_corpus(tmp_path_factory.mktemp("empty_corpus")))


def read_column_by_id(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(name, on_no_rows):
    assert on_no_rows[name].result() == []


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "benchmark_contamination",
        "duplicate_components",
        "url_verdicts",
    ],
)
def test_query_matches_reference_sql(name, on_samples, sample_dir):
    rows = on_samples[name].result()
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(get_query_sql(name))
        assert list(rows[0].asDict()) == expected.columns
        assert_same_rows(rows, expected.fetchall())


def test_shards_contain_each_document_once_and_are_balanced_by_size(
    on_samples, sample_dir
):
    rows = on_samples["document_shards"].result()
    texts = read_column_by_id(sample_dir, "documents", "text")
    digests = [
        (doc_id, len(body.encode()) + 16, zlib.crc32(body.encode()))
        for doc_id, body in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(digests)
    sizes = [row.size for row in rows]
    for shard in range(40):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 40) <= max(sizes)


def test_tokenization_round_trips_every_document(on_samples, sample_dir):
    rows = on_samples["document_pieces"].result()
    assert sorted(row.doc_id for row in rows if row.round_trips) == sorted(
        read_column_by_id(sample_dir, "documents", "text")
    )


def test_known_secret_formats_match_reference_regexes(on_samples, sample_dir):
    patterns = {
        "assign": r"""(?ai)((?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[\w+/.=-]{8,})""",
        "access": "(AKIA[A-Z0-9]{12,})",
        "hex": "([0-9a-f]{32,})",
    }
    rows = on_samples["secret_spans"].result()
    texts = read_column_by_id(sample_dir, "documents", "text")
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        matches = [
            (kind, *match.span(1))
            for kind in patterns
            for match in re.finditer(patterns[kind], texts[row.doc_id])
        ]
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(matches, key=lambda span: span[1])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        assert Counter({kind: row[f"n_{kind}"] for kind in patterns}) == Counter(
            span[0] for span in matches
        )


@pytest.mark.parametrize(
    ("name", "label"), [("toxicity_scores", "toxic"), ("quality_scores", "quality")]
)
def test_held_out_predictions_beat_majority_class_baseline(
    name, label, on_samples, sample_dir
):
    labels = read_column_by_id(sample_dir, "labels", label)
    rows = on_samples[name].result()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    positive_rate = fmean(labels[row.doc_id] for row in held_out_rows)
    assert fmean(
        row.predicted != labels[row.doc_id] for row in held_out_rows
    ) <= 0.7 * min(positive_rate, 1 - positive_rate)


def test_entropy_difference_is_higher_for_low_quality_unique_documents(
    on_samples, sample_dir
):
    singleton_ids = {
        row.doc_id
        for row in on_samples["duplicate_components"].result()
        if row.component_size == 1
    }
    labels = {
        doc_id: label
        for doc_id, label in read_column_by_id(sample_dir, "labels", "quality").items()
        if doc_id in singleton_ids
    }
    rows = on_samples["entropy_differences"].result()
    poor_scores, good_scores = (
        [row.score for row in rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert (
        fmean(
            good_score < poor_score
            for good_score in good_scores
            for poor_score in poor_scores
        )
        > 0.8
    )


@pytest.mark.parametrize("limit", [None, "8m"])
def test_pipeline_preserves_arrow_batch_size_config(
    spark, sample_dir, monkeypatch, limit
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = new_session(spark, {config_key: limit} if limit else {})
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("secrets", corpus_pipeline.mask_secrets)]
    )
    corpus_pipeline.run(session, sample_dir)
    assert session.conf.get(config_key, None) == limit


def test_every_pipeline_stage_takes_effect_on_edge_case_rows(
    spark, on_samples, sample_dir, tmp_path
):
    texts = read_column_by_id(sample_dir, "documents", "text")
    toxic_labels = read_column_by_id(sample_dir, "labels", "toxic")
    retained_ids = {row.doc_id for row in on_samples["pipeline"].result()}
    assert 0.6 < len(retained_ids) / len(texts) < 0.95
    assert (
        fmean(doc_id in retained_ids for doc_id in toxic_labels if toxic_labels[doc_id])
        < 0.2
    )

    clean_text = next(
        texts[doc_id]
        for doc_id in sorted(retained_ids)
        if toxic_labels.get(doc_id) == 0 and "token" not in texts[doc_id]
    )
    toxic_text = " ".join(
        texts[doc_id] for doc_id in toxic_labels if toxic_labels[doc_id]
    )
    # The password is made up for the test.
    bodies = [
        clean_text,
        clean_text + " more",
        toxic_text,
        read_column_by_id(sample_dir, "benchmark", "text")[0],
        "password: abcdefgh",
    ]
    rows = [(i, body, "en", "web", len(body)) for i, body in enumerate(bodies)]
    rows += [rows[0], (5, "", None, None, 0), (None, None, None, None, None)]
    docs_df = input_df = with_clashing_columns(frame(spark, SCHEMAS["documents"], rows))
    row_counts = []
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        run_stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        row_counts.append(docs_df.count())
    assert row_counts == [7, 5, 4, 4, 4]
    tokenizer = SentencePieceProcessor(get_sentencepiece_model_path())
    decoded = {
        row.doc_id: row.ids and tokenizer.decode(row.ids) for row in docs_df.collect()
    }
    assert decoded == {0: clean_text, 4: "password: [REDACTED]", 5: [], None: None}
    assert_clashing_columns_preserved(docs_df)
