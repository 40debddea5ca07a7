"""Toxicity classification using multi-width convolutions over hashed word embeddings with global max pooling.

The score depends only on the text. The decision threshold is calibrated per language, because the model is less
confident on languages with few training examples.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_materialized_column
from twinsift.llm.kernels.classifiers import WordClassifier
from twinsift.llm.rows import keyed, unused_column_name
from twinsift.llm.training import SampleLimits, Scorer, fit_scorer, get_valid_labels
from twinsift.scaling.bloom import build_bloom_predicate
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import Staged, stage

# Candidate thresholds are multiples of 1 / _TRAINING_STEPS.
_TRAINING_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer, a ``threshold`` per calibrated language ``key``, and a default for all other languages."""

    scorer: Scorer
    thresholds: Staged
    default_threshold: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    sample_limits: SampleLimits = SampleLimits(),
    default_threshold: float = 0.5,
    min_examples: int = 10,
) -> ToxicityModel:
    """Fit a toxicity model from ``labels`` (the id column and a ``label`` that is 1 for toxic documents).

    The classifier is trained on a sample capped by ``sample_limits``. Thresholds are calibrated on all labelled
    documents: each language with at least ``min_examples`` of each label gets the threshold with the fewest
    misclassifications, with ties going to the one closest to the default.

    Null ids, null labels and labels with no matching document are ignored. For duplicate ids, the text that sorts
    first is used for training. If only one label occurs, it becomes the score of every text. With no labels, no
    text is classified as toxic.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.col(lang_col).cast("string").alias("key"),
    )
    valid_labels = get_valid_labels(docs, labels, id_col)
    scorer = fit_scorer(
        WordClassifier, texts, valid_labels, sample_limits, unlabelled=0.0
    )
    candidates = texts.where(
        build_bloom_predicate(valid_labels, "id", F.col("id"))
        & F.col("key").isNotNull()
    )
    scored = candidates.select("id", "key", scorer.score("text").alias("score"))
    thresholds = calibrate_thresholds(
        lookup_join(scored, valid_labels, ["id"], skewed=False),
        default_threshold,
        min_examples,
    )
    return ToxicityModel(scorer, stage(thresholds), default_threshold)


def calibrate_thresholds(
    examples: DataFrame, default: float, min_examples: int
) -> DataFrame:
    """Pick the best ``threshold`` from a ``score`` histogram for each ``key`` with enough examples per ``label``."""
    step = F.least(
        F.floor(F.col("score") * _TRAINING_STEPS), F.lit(_TRAINING_STEPS - 1)
    ).alias("step")
    histogram = examples.groupBy("key", step).agg(
        F.expr("sum(label) AS toxic"), F.expr("sum(1 - label) AS clean")
    )
    bins = histogram.groupBy("key").agg(
        F.expr("collect_list(struct(step, toxic, clean)) AS bins"),
        F.expr("least(sum(toxic), sum(clean)) AS examples"),
    )
    errors_sql = "aggregate(bins, 0L, (sum, bin) -> sum + IF(bin.step < cut, bin.toxic, bin.clean))"
    candidate_sql = f"struct({errors_sql} AS errors, abs(cut / {_TRAINING_STEPS} - {default}D) AS distance, cut / {_TRAINING_STEPS} AS threshold)"
    best_threshold_sql = f"array_min(transform(sequence(1, {_TRAINING_STEPS - 1}), cut -> {candidate_sql})).threshold AS threshold"
    return bins.where(F.col("examples") >= min_examples).selectExpr(
        "key", best_threshold_sql
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``score``, the language's ``threshold`` and ``toxic`` (``score >= threshold``) to every row.

    Texts are never truncated, and identical texts get identical scores. Null text is scored as an empty string.
    Null or unknown languages use the default threshold.
    """
    # If the thresholds are not broadcast, this hash salts the join to spread each language across several tasks.
    by_language = keyed(docs, F.col(lang_col).cast("string")).withColumn(
        "draw", F.hash(F.col("row").cast("string"))
    )
    joined = lookup_join(by_language, model.thresholds, ["key"], "left")
    threshold_col = unused_column_name(docs, "_threshold")
    with_threshold = joined.select(
        "row.*",
        F.coalesce("threshold", F.lit(model.default_threshold)).alias(threshold_col),
    )
    scored = with_materialized_column(
        with_threshold, "score", model.scorer.score(text_col)
    )
    return scored.withColumns(
        {
            "threshold": F.col(threshold_col),
            "toxic": F.col("score") >= F.col(threshold_col),
        }
    ).drop(threshold_col)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, leaving the rest of ``docs`` unchanged."""
    packed = docs.select(
        F.col(text_col).alias("text"),
        F.col(lang_col).alias("lang"),
        F.struct("*").alias("row"),
    )
    return score_toxicity(packed, model).where("NOT toxic").select("row.*")
