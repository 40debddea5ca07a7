"""Inputs for the built-in jobs: corpus tables and the tokenizer model."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which is expected to contain at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate that is true when ``doc_id`` falls in the 25% held-out test split."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) for the training split."""
    return (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def get_sentencepiece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the SentencePiece model in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
