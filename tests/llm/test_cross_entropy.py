import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text, text, with_clashing_columns
from tests.support import assert_same_rows, frame, collect_sorted_rows
from twinsift.llm.cross_entropy import cross_entropy_difference
from twinsift.llm.kernels import ngrams
from twinsift.scaling import staging

DOCS_SCHEMA = "doc_id bigint, text string, wanted boolean"


def brute_force_cross_entropy(docs, order, prior=100.0):
    tokenized_docs = [(body or "").encode().lower().split() for _, body, _ in docs]
    target_word_counts = Counter(
        word
        for words, (*_, is_target) in zip(tokenized_docs, docs)
        if is_target
        for word in words
    )
    vocabulary = {word for word, count in target_word_counts.items() if count >= 2}
    ngrams_by_doc = []
    for words in tokenized_docs:
        padded = (
            ["end"] * (order - 1)
            + [word if word in vocabulary else "other" for word in words]
            + ["end"]
        )
        ngrams_by_doc.append(
            [tuple(padded[i : i + order]) for i in range(len(words) + 1)]
        )
    ngram_counts = [
        Counter(ngram[-n:] for ngram in doc_ngrams for n in range(1, order + 1))
        for doc_ngrams in ngrams_by_doc
    ]
    context_counts = [
        Counter(ngram[-n:-1] for ngram in doc_ngrams for n in range(1, order + 1))
        for doc_ngrams in ngrams_by_doc
    ]

    def compute_entropies(train_indices):
        ngram_totals = Counter()
        context_totals = Counter()
        for i in train_indices:
            ngram_totals.update(ngram_counts[i])
            context_totals.update(context_counts[i])
        scale = max(
            sum(
                len(doc_ngrams)
                for doc_ngrams, doc in zip(ngrams_by_doc, docs)
                if doc[2]
            ),
            1,
        ) / max(context_totals[()], 1)
        for i, doc_ngrams in enumerate(ngrams_by_doc):
            losses = []
            for ngram in doc_ngrams:
                probability = 1 / (len(vocabulary) + 2)
                weight = len(vocabulary) + 2
                for n in range(1, order + 1):
                    count = ngram_totals[ngram[-n:]] - ngram_counts[i][ngram[-n:]] * (
                        i in train_indices
                    )
                    context_count = context_totals[ngram[-n:-1]] - context_counts[i][
                        ngram[-n:-1]
                    ] * (i in train_indices)
                    probability = (count * scale + weight * probability) / (
                        context_count * scale + weight
                    )
                    weight = prior
                losses.append(-math.log2(probability))
            yield math.fsum(losses) / len(doc_ngrams)

    target = compute_entropies({i for i, doc in enumerate(docs) if doc[2]})
    background = compute_entropies(range(len(docs)))
    return [
        (doc[0], len(doc_ngrams), a, b, a - b)
        for doc, doc_ngrams, a, b in zip(docs, ngrams_by_doc, target, background)
    ]


def collect_scores(df, **options):
    return collect_sorted_rows(cross_entropy_difference(df, F.col("wanted"), **options))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_multiple_slabs_and_shards_match_brute_force(spark, order):
    docs = [
        (i, text(i, i % 70) + " hot pair" * (i % 3 * 9), i % 4 == 0) for i in range(200)
    ]
    actual = collect_scores(
        frame(spark, DOCS_SCHEMA, docs),
        order=order,
        slab_bytes=4000,
        ngrams_per_shard=1500,
    )
    assert_same_rows(actual, brute_force_cross_entropy(docs, order))


def test_multi_level_count_aggregation_matches_brute_force(spark):
    docs = [(i, f"{text(i, 20)} hot pair", i % 4 == 0) for i in range(30)]
    assert_same_rows(
        collect_scores(frame(spark, DOCS_SCHEMA, docs), slab_bytes=1, fan_in=4),
        brute_force_cross_entropy(docs, 2),
    )


def test_vocabulary_includes_word_seen_twice_in_large_target_corpus(spark):
    docs = [(i, "a " * 100_000, True) for i in range(21)]
    docs += [(21, "rare rare", True), (22, "rare", False), (23, "unseen", False)]
    *_, rare_row, unseen_row = collect_scores(frame(spark, DOCS_SCHEMA, docs), order=1)
    num_end_tokens, vocab_size = 22, 4
    smoothed_total = 2_100_002 + num_end_tokens + vocab_size
    assert rare_row[2] == pytest.approx(
        -(
            math.log2(3 / smoothed_total)
            + math.log2((num_end_tokens + 1) / smoothed_total)
        )
        / 2
    )
    assert unseen_row[2] == pytest.approx(
        -(
            math.log2(1 / smoothed_total)
            + math.log2((num_end_tokens + 1) / smoothed_total)
        )
        / 2
    )


@pytest.mark.parametrize(
    ("order", "head_words", "fan_in"), [(1, 1, 100), (2, 50, 4), (3, 500, 100)]
)
def test_long_tail_vocabulary_matches_brute_force(spark, order, head_words, fan_in):
    docs = [
        (i, text(i, i % 70) + " hot pair" * (i % 3 * 9), i % 2 == 0) for i in range(100)
    ]
    docs += [
        (100, "hot " * 600, True),
        (101, "hot " * 600, False),
        (102, None, True),
        (None, "", None),
    ]
    actual = collect_scores(
        frame(spark, DOCS_SCHEMA, docs),
        order=order,
        head_words=head_words,
        fan_in=fan_in,
        slab_bytes=2000,
    )
    assert_same_rows(actual, brute_force_cross_entropy(docs, order))


def test_long_tail_vocabulary_stages_texts_only_once(spark, monkeypatch):
    staged_tables = []
    original_measured = staging._measured
    monkeypatch.setattr(
        staging,
        "_measured",
        lambda *args: staged_tables.append(original_measured(*args))
        or staged_tables[-1],
    )
    docs = [(i, text(i % 10, 30), True) for i in range(20)]
    assert_same_rows(
        collect_scores(frame(spark, DOCS_SCHEMA, docs), head_words=5),
        brute_force_cross_entropy(docs, 2),
    )
    assert sum("ids" in staged.column_bytes for staged in staged_tables) == 1


@pytest.mark.parametrize("word_bits", [21, 22, 32, 50])
def test_ngrams_with_large_token_ids_do_not_collide(word_bits):
    def compute_entropies(tokens):
        bits = int(tokens.max()).bit_length()
        contents = ngrams._packed(tokens, np.arange(600) < 300)
        slab = pa.table({"slab": [0], "ids": [list(range(20))], "contents": [contents]})
        (partial_counts,) = ngrams.partial_counts(slab.to_batches(), 3, bits, 5)
        total_counts = ngrams.total_counts(pa.table(partial_counts))
        return ngrams.cross_entropies(
            slab, total_counts, ngrams.SmoothingParams(3, 7, (300, 600), 10.0), bits, 5
        ).to_pylist()

    small_ids = np.random.default_rng(1).integers(2, 8, 600)
    small_ids[29::30] = 1
    assert compute_entropies(
        np.where(small_ids > 3, small_ids << (word_bits - 3), small_ids)
    ) == compute_entropies(small_ids)


def test_word_order_alone_identifies_unseen_in_domain_texts(spark):
    def generate_word_pairs(seed, reverse):
        """Generate pairs of words frequent enough to be in vocabulary, so only counts can favour target documents."""
        return " ".join(
            " ".join([word[:2], f"{word[:2]}x"][:: -1 if reverse else 1])
            for word in generate_text(seed, 60)
        )

    docs = [(i, generate_word_pairs(i, i >= 200), i < 100) for i in range(400)]
    scores = [row[-1] for row in collect_scores(frame(spark, DOCS_SCHEMA, docs))]
    assert max(scores[100:200]) < min(scores[200:])
    assert abs(sum(scores[:100]) - sum(scores[100:200])) / 100 < 0.1


@pytest.mark.parametrize("wanted", [True, None])
def test_edge_case_rows_with_and_without_target_documents(spark, wanted):
    docs = [
        (1, None, wanted),
        (2, "", False),
        (None, "A b\ta B", wanted),
        (3, "a b", None),
        (3, "a b", None),
    ]
    docs.append((4, text(1, 40_000), wanted))
    assert_same_rows(
        collect_scores(
            with_clashing_columns(frame(spark, DOCS_SCHEMA, docs)), slab_bytes=1000
        ),
        brute_force_cross_entropy(docs, 2),
    )
