"""Queries that run each operator on a full table in a corpus directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.llm.cross_entropy import cross_entropy_difference
from twinsift.llm.decontamination import find_contamination
from twinsift.llm.kernels.secret_spans import KNOWN_KINDS, RANDOM_KIND
from twinsift.llm.near_duplicates import near_duplicate_groups
from twinsift.llm.pieces import encode_pieces
from twinsift.llm.quality import fit_quality, score_quality
from twinsift.llm.rows import sparse_lookup
from twinsift.llm.secret_scan import scan_secrets
from twinsift.llm.sharding import shard_records, write_shards
from twinsift.llm.tables import (
    is_held_out,
    get_sentencepiece_model_path,
    read_table,
    read_training_labels,
)
from twinsift.llm.top_k import quantize_vector, top_k_by_inner_product
from twinsift.llm.toxicity import fit_toxicity, score_toxicity
from twinsift.llm.url_filter import apply_url_rules, create_rules_table
from twinsift.scaling.staging import new_scratch_folder, stage

# Each rule is (verdict, host, path).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# Storage overhead per document, excluding its text.
_RECORD_OVERHEAD_BYTES = 16


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, quantized in steps of 1/1024."""
    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize_vector("embedding", 1024)
    )
    return top_k_by_inner_product(
        vectors_df, vectors_df.where("vec_id % 100 = 0"), k=10
    )


def document_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents to 40 shards balanced by byte size, and return the assignments read back from the files.

    Documents are sorted by a hash of the text, which mixes sources well and keeps identical texts adjacent.
    Null text has zero bytes, so its checksum is 0.
    """
    record_size = (
        F.zeroifnull(F.octet_length("text")).cast("bigint") + _RECORD_OVERHEAD_BYTES
    )
    sharded_df = shard_records(
        read_table(spark, data_dir, "documents"),
        40,
        [F.xxhash64("text"), "doc_id"],
        record_size,
    )
    return write_shards(sharded_df, folder or new_scratch_folder(spark)).select(
        "doc_id",
        record_size.alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"),
        get_sentencepiece_model_path(tokenizer_dir),
    )
    return encoded_df.select("doc_id", "n_tokens", "round_trips", "ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _digest(F.sort_array(F.col("items").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at 0.3 (``predicted``) and a per-language threshold (``toxic``)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    )
    return scored_df.select(*_prediction_columns(0.3), "threshold", "toxic")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its known-pattern spans, and all of its spans."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_secrets, KNOWN_KINDS),
        _digest(
            format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND))
        ).alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_table(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def entropy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy difference between the high-quality subset and the full corpus.

    Lower scores indicate greater similarity to the documents labelled as high quality.
    """
    positives_df = (
        read_training_labels(spark, data_dir, "quality")
        .where("label = 1")
        .selectExpr("doc_id AS key", "TRUE AS good")
    )
    docs = read_table(spark, data_dir, "documents").selectExpr("doc_id AS key", "text")
    labelled_df = sparse_lookup(docs, stage(positives_df.distinct())).withColumnRenamed(
        "key", "doc_id"
    )
    return cross_entropy_difference(labelled_df, F.col("good"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and classify it at a threshold of 0.7."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    ).select(_prediction_columns(0.7))


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), is_held_out().alias("held_out"), F.col("score"), predicted]


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
