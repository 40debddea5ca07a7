"""Text classifier training on a size-limited sample of the labelled documents."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.llm.kernels.classifiers import TextClassifier
from twinsift.llm.kernels.texts import release_memory
from twinsift.llm.rows import apply_in_chunks, to_valid_utf8
from twinsift.scaling.joins import union_all
from twinsift.scaling.staging import Staged, stage, stage_table


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text in a training sample. Each label gets half of each limit.

    Documents are sampled by a hash of their id and never truncated. Any that exceed the remaining budget are skipped.
    """

    rows: int = 8000
    bytes: int = 16 * 2**20


@dataclass(frozen=True)
class Scorer:
    """A fitted classifier, or a ``constant`` fallback score if the training data did not contain both labels."""

    classifier: TextClassifier | None
    constant: float = 0.0

    def score(self, text_col: str) -> Column:
        """Return the probability of label 1, based only on the full text. Nulls are treated as empty strings."""
        return (
            apply_in_chunks(self.classifier, "double", to_valid_utf8(text_col))
            if self.classifier
            else F.lit(self.constant)
        )


def get_valid_labels(docs: DataFrame, labels: DataFrame, id_col: str) -> Staged:
    """Return the ``id`` and ``label`` of each document labelled 0 or 1. Conflicting labels resolve to 1."""
    valid = labels.select(F.col(id_col).alias("id"), F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    deduplicated = valid.groupBy("id").agg(F.max("label").alias("label"))
    return stage(
        docs.select(F.col(id_col).alias("id")).distinct().join(deduplicated, "id"),
        share="avg(label)",
    )


def fit_scorer(
    fit: Callable[[pa.Array, np.ndarray, float], TextClassifier],
    texts: DataFrame,
    labels: Staged,
    sample_limits: SampleLimits,
    unlabelled: float,
) -> Scorer:
    """Fit a scorer on a sample of labelled texts (``id``, ``text``). With no labels, every score is ``unlabelled``."""
    positive_rate = labels.measures["share"]
    if positive_rate in (None, 0, 1):
        return Scorer(
            None, unlabelled if positive_rate is None else float(positive_rate)
        )

    ranked = labels.frame.withColumn("rank", F.xxhash64("id"))
    sampled_labels = union_all(
        ranked.where(f"label = {label}").orderBy("rank").limit(sample_limits.rows // 2)
        for label in (0, 1)
    )
    candidates = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("rank", "label")
        .agg(F.min("text").alias("text"))
    )
    candidates = stage_table(
        candidates.withColumn("bytes", F.zeroifnull(F.octet_length("text")))
    ).frame

    remaining_bytes = [sample_limits.bytes // 2] * 2
    selected_ranks = []
    for rank, label, size in sorted(
        candidates.select("rank", "label", "bytes").collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ranks.append(rank)
    selected = texts.sparkSession.createDataFrame(
        pa.table({"rank": pa.array(selected_ranks, pa.int64())})
    )
    sample = candidates.join(F.broadcast(selected), "rank").select(
        "rank", "label", to_valid_utf8("text").alias("text")
    )
    sample = sample.toArrow().sort_by("rank")
    if len(sample["label"].unique()) < 2:
        return Scorer(None, positive_rate)
    classifier = fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), positive_rate
    )
    del sample
    release_memory()
    return Scorer(classifier)
