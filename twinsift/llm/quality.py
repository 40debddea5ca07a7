"""Byte-level quality classifier that applies learned filters to overlapping chunks covering the whole document.

Each filter is max-pooled within each chunk. The maximum and mean across chunks are then combined into one
probability, so the score reflects both a single low-quality passage and defects spread throughout the text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_materialized_column
from twinsift.llm.kernels.classifiers import ByteClassifier
from twinsift.llm.training import SampleLimits, Scorer, fit_scorer, get_valid_labels


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    bound: SampleLimits = SampleLimits(),
) -> Scorer:
    """Train a quality classifier on a sample of labelled documents, with the sample size limited by ``bound``.

    ``labels`` contains the id column and a ``label`` that is 1 for high-quality documents. Null ids, null labels and
    labels with no matching document are ignored. For duplicate ids, the minimum text is used. If only one class is
    present, every text scores that label. If there are no labels, every text scores 1.
    """
    texts_df = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
    )
    return fit_scorer(
        ByteClassifier,
        texts_df,
        get_valid_labels(docs, labels, id_col),
        bound,
        unlabelled=1.0,
    )


def score_quality(docs: DataFrame, model: Scorer, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that the text is high quality. Null text is scored as an empty string.

    Text is never truncated, identical texts get the same score, and no shuffle is required.
    """
    return with_materialized_column(docs, "score", model.score(text_col))
