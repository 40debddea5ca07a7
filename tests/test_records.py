"""Tests for record parsing, tokenising and shingling."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests import brute_force
from tests.support import frame, collect_sorted_rows, shuffled_rows
from twinsift import drop_short, parse_records, shingle, tokenize, unique_records


def lines(spark, *texts):
    return frame(spark, "line string", [(text,) for text in texts])


def shingle_single_text(spark, text, shingle_size):
    return shingle(parse_records(lines(spark, f"d1 {text}")), shingle_size).first()


@pytest.mark.parametrize(
    ("text", "size", "count"),
    [
        ("the cat sat on mat", 2, 4),
        ("the cat sat", 3, 1),
        ("the cat sat", 1, 3),
        ("a b a b a b", 2, 2),
        *(("the quick brown fox jumps", size, 6 - size) for size in range(1, 6)),
    ],
)
def test_each_distinct_ngram_produces_one_shingle(spark, text, size, count):
    record = shingle_single_text(spark, text, size)
    assert (record.id, record.n_words, len(record.shingles)) == (
        "d1",
        len(text.split()),
        count,
    )


def test_shingles_are_signed_crc32_values_in_ascending_order(spark):
    assert shingle_single_text(spark, "the cat sat on mat", 2).shingles == [
        -1294248548,
        472549052,
        583605520,
        1980480342,
    ]


def test_short_record_has_no_shingles_and_is_dropped(spark):
    assert shingle_single_text(spark, "cat", 3).shingles is None
    assert collect_sorted_rows(
        drop_short(parse_records(lines(spark, "d1 a b", "d2 a b c")), 3).select("id")
    ) == [("d2",)]


def test_shingle_delimiter_is_not_escaped(spark):
    assert (
        shingle_single_text(spark, "a;b c", 2).shingles
        == shingle_single_text(spark, "a b;c", 2).shingles
    )


def test_long_text_is_fully_shingled_with_downstream_filter(spark):
    words = [f"w{i}" for i in range(60_000)]
    records_df = shingle(
        parse_records(lines(spark, " ".join(["d1", *words]))), 3
    ).where("size(shingles) > 0")
    assert set(records_df.first().shingles) == brute_force.shingles(words)


def test_parsing_drops_malformed_lines_and_empty_tokens(spark):
    records_df = parse_records(lines(spark, "lonely", "", "   ", "  d1  a  B, ", "d2 "))
    assert collect_sorted_rows(records_df.select("id", "words", "n_words")) == [
        ("d1", ["a", "B,"], 2),
        ("d2", [], 0),
    ]


def test_strict_parsing_raises_only_on_separator_only_lines(spark):
    assert parse_records(lines(spark, "lonely", "", "d1 a"), strict=True).count() == 1
    with pytest.raises(SparkRuntimeException, match="separators only"):
        parse_records(lines(spark, "d1 a", "  "), strict=True).count()


@pytest.mark.parametrize("sep", [".", "|", "\\", "::", "\\s+", "[", "$", "\\E"])
def test_separators_are_literal(spark, sep):
    record = parse_records(lines(spark, sep.join(["d1", "a b", "", "c"])), sep).first()
    assert (record.id, record.words) == ("d1", ["a b", "c"])


def test_parsing_supports_regex_separator(spark):
    assert collect_sorted_rows(
        parse_records(lines(spark, "d1\ta  b", "d2"), r"\s+", regex=True).select(
            "words"
        )
    ) == [(["a", "b"],)]


def test_tokenize_casts_ids_to_string_and_preserves_other_columns(spark):
    df = frame(
        spark,
        "key bigint, lang string, text string",
        [(9, "en", "a\nb c"), (10, None, None)],
    )
    assert collect_sorted_rows(tokenize(df, "key", "text")) == [
        ("10", None, [], 0),
        ("9", "en", ["a\nb", "c"], 2),
    ]


def test_deduplication_keeps_lexicographically_smallest_valid_line_per_id(spark):
    records_df = unique_records(
        lines(spark, "d1 z z z", "d1 a", "d1 m m m", "d1 m m m"), 3
    )
    assert collect_sorted_rows(records_df.select("id", "words")) == [
        ("d1", ["m", "m", "m"])
    ]


def test_shingle_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="shingle_size must be at least 1"):
        shingle(parse_records(lines(spark, "d1 a")), 0)


@pytest.mark.parametrize(("sep", "regex"), [(r"[ \t]+", True), (" ", False)])
def test_only_lines_with_duplicate_ids_are_shuffled(spark, sep, regex):
    corpus_df = lines(
        spark, *(f"d{n} x y z" for n in range(1000)), "d7 a b c", "d8 z z z", "d9 a"
    )
    records_df = unique_records(corpus_df, 3, sep, regex=regex).select("id", "words")
    assert dict(collect_sorted_rows(records_df)) == {
        f"d{n}": list("abc" if n == 7 else "xyz") for n in range(1000)
    }
    assert 0 < shuffled_rows(records_df) < 20 and records_df.count() == 1000
