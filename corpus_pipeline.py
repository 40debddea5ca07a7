"""Turn a raw corpus into training tokens: drop toxic, duplicate and contaminated documents, mask secrets, tokenise.

Each stage takes the session, the output of the previous stage, and the corpus directory containing the labels and
the benchmark. All but the last preserve their input columns, including extra ones. Null and empty texts pass through
like any other unflagged text, and an empty input produces an empty output.

Unless the session already limits the Arrow batch size in bytes, the stages that run Python set a low limit on it.
``run`` unsets that limit on exit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from twinsift.llm.decontamination import drop_contaminated
from twinsift.llm.near_duplicates import drop_near_duplicates
from twinsift.llm.pieces import encode_pieces
from twinsift.llm.secret_scan import redact_secrets
from twinsift.llm.tables import (
    get_sentencepiece_model_path,
    read_table,
    read_training_labels,
)
from twinsift.llm.toxicity import drop_toxic, fit_toxicity
from twinsift.scaling.staging import new_scratch_folder

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the corpus's labelled documents and drop the documents it flags."""
    _limit_arrow_batch_size(spark)
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "toxic"),
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingles, threshold 0.8)."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every secret and update ``n_chars`` for the modified texts."""
    _limit_arrow_batch_size(spark)
    return redact_secrets(docs, length_col="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``, and add ``round_trips`` and ``n_tokens``."""
    _limit_arrow_batch_size(spark)
    return encode_pieces(docs, get_sentencepiece_model_path()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents. Each stage's output is written to shared storage and read back."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = new_scratch_folder(spark)
    original_limit = spark.conf.get(_BATCH_LIMIT, None)
    try:
        for name, stage_fn in STAGES:
            stage_fn(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
            docs = spark.read.parquet(f"{staging_dir}/{name}")
    finally:
        if original_limit is None:
            spark.conf.unset(_BATCH_LIMIT)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless a limit is already set.

    Batches of full texts are copied several times off-heap, while the shuffles of other stages fill the heap.
    """
    spark.conf.set(_BATCH_LIMIT, spark.conf.get(_BATCH_LIMIT, "2m"))
