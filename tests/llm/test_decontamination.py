import random
import re

import pytest

from tests.llm.support import (
    assert_clashing_columns_preserved,
    create_docs_df,
    generate_text,
    text,
    with_clashing_columns,
)
from tests.support import frame, sort_rows, collect_sorted_rows
from twinsift.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(body):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (body or "").encode().lower().decode()
    )


def brute_force_contamination(docs, items, window=13):
    item_ids_by_ngram = {}
    for item_id, body in items:
        words = tokenize(body)
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + width]), set()
            ).add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, body in docs:
        words, matched_positions, matched_item_ids = tokenize(body), set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if (ngram := tuple(words[start : start + width])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        starts = sorted(i for i in matched_positions if i - 1 not in matched_positions)
        ends = sorted(
            i + 1 for i in matched_positions if i + 1 not in matched_positions
        )
        yield doc_id, len(words), len(matched_positions), list(
            zip(starts, ends)
        ), sorted(matched_item_ids), 20 * len(matched_positions) >= len(words) > 0


def assert_equals_brute_force(spark, docs, items, **options):
    result_df = find_contamination(
        create_docs_df(spark, docs), frame(spark, BENCHMARK_SCHEMA, items), **options
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_contamination(docs, items, **options)
    )


def test_finds_all_window_length_spans_and_ignores_shorter_ones(either_spark):
    item_words = generate_text(0, 40)
    spans = [(start, length) for start in range(28) for length in (12, 13, 14)]
    docs = [
        (i, f"{text(i + 1, i)} {' '.join(item_words[start : start + length])} end")
        for i, (start, length) in enumerate(spans)
    ]
    assert_equals_brute_force(either_spark, docs, [(7, " ".join(item_words))])


@pytest.mark.parametrize("window", [5, 13])
def test_repetitive_texts_and_variable_length_items_match_brute_force(spark, window):
    rng = random.Random(window)

    def generate_repetitive_text(length):
        return " ".join(rng.choices("abc", weights=[8, 3, 1], k=length))

    items = [(length, generate_repetitive_text(length)) for length in range(5, 30)] + [
        (1, "d"),
        (2, "c c"),
        (3, "c b c"),
    ]
    docs = [
        (i, generate_repetitive_text(rng.randint(0, 60)) + " d" * (i % 7 == 0))
        for i in range(150)
    ]
    assert_equals_brute_force(spark, docs, items, window=window)


def test_edge_case_rows_match_brute_force(spark):
    passage, other_passage = text(1, 20), text(2, 15)
    items = [
        (1, passage),
        (1, passage),
        (10, passage),
        (None, other_passage),
        (3, None),
        (4, "?!"),
        (5, "Éa_B9"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (None, passage),
        (3, passage.upper().replace(" ", ",\n")),
        (4, other_passage),
        (4, other_passage),
    ]
    docs += [
        (4, "clean"),
        (5, "éa b9"),
        (6, "Éa b9"),
        (7, f"{text(3, 100_000)} {passage}"),
        (8, "a " * 50_000),
    ]
    assert_equals_brute_force(spark, docs, items)


def test_five_percent_contamination_threshold_is_inclusive(spark):
    item_text = text(1, 13)
    docs_df = create_docs_df(
        spark,
        [
            (num_words, f"{item_text} {'x ' * (num_words - 13)}")
            for num_words in (260, 261)
        ],
    )
    result_df = find_contamination(
        docs_df, frame(spark, BENCHMARK_SCHEMA, [(1, item_text)])
    )
    assert collect_sorted_rows(result_df.select("doc_id", "contaminated")) == [
        (260, True),
        (261, False),
    ]


def test_empty_tables(spark):
    assert_equals_brute_force(spark, [], [(1, "a b")])
    assert_equals_brute_force(spark, [(1, text(1, 30))], [])


def test_only_contaminated_rows_are_dropped(either_spark):
    item_text = text(1, 20)
    docs_df = create_docs_df(
        either_spark,
        [
            (1, item_text),
            (1, "clean"),
            (None, item_text),
            (None, None),
            (2, "twice"),
            (2, "twice"),
        ],
    )
    clean_df = drop_contaminated(
        with_clashing_columns(docs_df),
        frame(either_spark, BENCHMARK_SCHEMA, [(1, item_text)]),
    )
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        (None, None),
        (1, "clean"),
        (2, "twice"),
        (2, "twice"),
    ]
    assert_clashing_columns_preserved(clean_df)
