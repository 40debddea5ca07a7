"""The toxic terms in these tests are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_clashing_columns_preserved,
    generate_text,
    text,
    with_clashing_columns,
)
from tests.support import frame, collect_sorted_rows
from twinsift.llm.kernels.classifiers import WordClassifier
from twinsift.llm.kernels.convnet import ConvNet, ConvNetConfig, Sequences
from twinsift.llm.quality import fit_quality, score_quality
from twinsift.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from twinsift.llm.training import SampleLimits, fit_scorer, get_valid_labels

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, label int"
INSULTS = ["zorf", "grexling", "vüx"]


def generate_text_with_insert(seed, phrase):
    words = generate_text(seed, 60)
    words.insert(seed % 60, phrase)
    return " ".join(words)


def create_labelled_data(spark, texts):
    """Return documents and labels (0 for even ids, 1 for odd), plus null, duplicate and unmatched label rows."""
    labels = [(i, i % 2) for i in range(len(texts))] + [
        (None, 1),
        (0, None),
        (1, 1),
        (10**6, 1),
    ]
    return frame(spark, DOCS, [(i, body, "en") for i, body in enumerate(texts)]), frame(
        spark, LABELS, labels
    )


def create_edge_case_docs(spark, passage):
    """Create edge-case documents. Odd ids contain `passage`, in one case at the very end of a long text."""
    long_text = text(1, 30_000)
    texts = {
        0: None,
        2: "",
        4: long_text,
        5: f"{long_text} {passage}",
        6: text(2, 60),
        7: passage,
    }
    rows = [(i, body, [None, "en", "xx"][i % 3]) for i, body in texts.items()] + [
        (None, "", "en")
    ] * 2
    return with_clashing_columns(frame(spark, DOCS, rows)).withColumn(
        "score", F.lit("old")
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ConvNet(
        ConvNetConfig(3, (1, 2, 3), 8, 2, 0.0, 1.0, 0.1), rng.normal(size=(30, 3))
    )
    network.embeddings, network.filters = network.embeddings.astype(
        float
    ), network.filters.astype(float)
    network.output[:] = rng.normal(size=(2, 3))
    sequences = Sequences(rng.integers(1, 30, (50, 2)), np.array([0, 30, 30, 50]))
    labels = np.array([1, 0, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(sequences))).sum()

    dense_grads, token_ids, token_grads = network.gradients(
        sequences, np.arange(3), labels, np.ones(3), np.ones(3)
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, token_ids, token_grads)
    params = (
        network.filters,
        network.biases,
        network.output,
        network.intercept,
        network.embeddings,
    )
    for param, grad in zip(params, (*dense_grads, embedding_grads)):
        loss_before = compute_loss()
        delta = 1e-7 * np.sign(grad)
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_wide_filters_learn_toxic_phrase_from_word_order():
    texts = pa.array(
        [
            generate_text_with_insert(i, "zorf off" if i % 2 else "off zorf")
            for i in range(4400)
        ]
    )
    labels = np.arange(4400) % 2
    scores = WordClassifier(texts[:4000], labels[:4000], 0.5)(texts[4000:]).to_numpy()
    assert np.mean((scores >= 0.5) == labels[4000:]) > 0.95


@pytest.mark.parametrize("stem", ["zorfl", "grexling"])
def test_detects_toxic_stem_with_unseen_suffixes(stem):
    texts = pa.array(
        [
            generate_text_with_insert(
                i, f"{stem}{chr(97 + i % 13)}" if i % 2 else "friend"
            )
            for i in range(300)
        ]
    )
    classifier = WordClassifier(texts, np.arange(300) % 2, 0.5)
    unseen_texts = [
        generate_text_with_insert(1000 + i, f"{stem}{suffix}")
        for i, suffix in enumerate(["s", "ung", "ée"])
    ]
    assert min(classifier(pa.array(unseen_texts)).to_pylist()) > 0.5


def test_does_not_overfit_mislabelled_texts():
    is_toxic = np.arange(2000) % 10 == 0
    is_mislabelled = np.arange(2000) % 100 == 1
    texts = pa.array(
        [
            generate_text_with_insert(i, INSULTS[i % 3] if toxic else "friend")
            for i, toxic in enumerate(is_toxic)
        ]
    )
    labels = (is_toxic | is_mislabelled).astype(int)
    scores = WordClassifier(texts, labels, labels.mean())(texts).to_numpy()
    assert scores[is_mislabelled].max() < 0.1 and scores[is_toxic].min() > 0.5


def test_detects_toxicity_at_any_position_in_edge_case_rows(spark):
    texts = [
        generate_text_with_insert(i, INSULTS[i % 3] if i % 2 else "friend")
        for i in range(300)
    ]
    model = fit_toxicity(*create_labelled_data(spark, texts))
    docs_df = create_edge_case_docs(spark, "«VÜX!»")
    scored_df = score_toxicity(docs_df, model)
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert collect_sorted_rows(scored_df.where("toxic").select("doc_id")) == [
        (5,),
        (7,),
    ]
    assert scores[0] == scores[2] == scores[None] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert_clashing_columns_preserved(scored_df)
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        docs_df.where("doc_id % 2 IS DISTINCT FROM 1")
    )


def test_scores_quality_of_held_out_texts_and_edge_case_rows(spark):
    def generate_noisy_text(seed):
        return (
            random.Random(seed)
            .choice([" | ", "### ", "!! "])
            .join(generate_text(seed, 80))
        )

    docs_df, labels_df = create_labelled_data(
        spark,
        [
            text(i, 120) if i % 2 else f"{text(-i, i % 90)} {generate_noisy_text(i)}"
            for i in range(400)
        ],
    )
    model = fit_quality(docs_df, labels_df.where("doc_id < 300"))
    assert (
        score_quality(docs_df, model)
        .where("doc_id >= 300 AND (score >= 0.5) = (doc_id % 2 = 1)")
        .count()
        >= 98
    )

    scored_df = score_quality(
        create_edge_case_docs(spark, generate_noisy_text(1)), model
    )
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert (
        scores[0] == scores[2] == scores[None]
        and scores[5] < scores[4]
        and scores[7] < 0.5 < scores[6]
    )
    assert_clashing_columns_preserved(scored_df)


@pytest.mark.parametrize(
    ("labels", "toxicity", "quality"),
    [([], 0, 1), ([(1, 1)], 1, 1), ([(1, 0), (2, 1)], 0, 0)],
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, labels, toxicity, quality
):
    docs_df = frame(spark, DOCS, [(1, "a", "en")])
    labels = frame(spark, LABELS, labels)
    assert (
        score_toxicity(docs_df, fit_toxicity(docs_df, labels)).first().score == toxicity
    )
    assert score_quality(docs_df, fit_quality(docs_df, labels)).first().score == quality


def test_training_sample_respects_limits_without_truncating_texts(spark):
    docs_df, labels_df = create_labelled_data(
        spark, ["x" * (100 if i % 2 else 10) for i in range(200)]
    )
    captured_args = []
    texts_df = docs_df.selectExpr("doc_id AS id", "text")
    limits = SampleLimits(rows=40, bytes=1100)
    fit_scorer(
        lambda *args: captured_args.extend(args),
        texts_df,
        get_valid_labels(docs_df, labels_df, "doc_id"),
        limits,
        0.0,
    )
    assert (
        sorted(map(len, captured_args[0].to_pylist())) == [10] * 20 + [100] * 5
        and captured_args[2] == 0.5
    )


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    scores = {"sure": (0.05, 0.95), "timid": (0.02, 0.205), "touchy": (0.705, 0.9)}
    rows = [
        (lang, label, class_scores[label])
        for lang, class_scores in scores.items()
        for label in (0, 1) * 3
    ]
    examples_df = frame(
        spark,
        "key string, label int, score double",
        [*rows, ("rare", 0, 0.9), ("rare", 1, 1.0)],
    )
    assert collect_sorted_rows(calibrate_thresholds(examples_df, 0.5, 3)) == [
        ("sure", 0.5),
        ("timid", 0.2),
        ("touchy", 0.71),
    ]
