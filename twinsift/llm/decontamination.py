"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A text's *fingerprints* are the minimum hashes in each sliding window of ``w`` word ``k``-grams. Two texts that share
a span of ``k + w - 1`` words select the same k-gram in it, so a join on fingerprints finds every such span.
Each match is then extended word by word in both directions, which also eliminates hash collisions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_materialized_column
from twinsift.functions.text import split_words
from twinsift.llm.rows import ascii_lower, keyed, row_key, sparse_lookup
from twinsift.scaling.bloom import build_bloom_predicate
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import stage, stage_table
from twinsift.validation import require_positive

# Any non-alphanumeric ASCII character. Java regexes match individually listed characters much faster than ranges.
_SEPARATOR = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]"
)

# The benchmark's Bloom filter is probed with every corpus fingerprint, so it needs a very low false positive rate.
_FILTER_BITS_PER_KEY = 256


@dataclass(frozen=True)
class _Winnowing:
    """Winnowing parameters that detect every shared span of at least ``guarantee`` words."""

    guarantee: int

    @property
    def gram(self) -> int:
        """The k-gram length: long enough to be rare in unrelated text, short enough that most hashes are discarded."""
        return math.ceil(self.guarantee * 3 / 5)

    @property
    def hashes(self) -> str:
        """SQL expression that hashes every sequence of ``gram`` consecutive words."""
        gram_sql = ", ".join(f"codes[i + {offset}]" for offset in range(self.gram))
        return f"transform(sequence(0, size(codes) - {self.gram}), i -> xxhash64({self.guarantee}, {gram_sql}))"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    window: int = 13,
    one_word_in: int = 20,
) -> DataFrame:
    """Return one row per row of ``docs``, describing its overlap with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A *window* is ``window``
    consecutive words of a benchmark item, or the whole item if it is shorter. A document word is *matched* if it lies
    in an occurrence of a window. Null and empty texts have no words in either input. Rows with null or duplicate ids
    are processed normally; a null ``item_id`` still matches words but is not listed. Other columns are ignored.

    Args:
        docs: The training documents, of any length.
        benchmark: The benchmark items, with ``item_id`` and ``text`` columns. If empty, nothing matches.
        id_col: The documents' id column.
        text_col: The documents' text column.
        window: Minimum match length in words. Shorter items must match in full.
        one_word_in: A document is contaminated if at least ``1 / one_word_in`` of its words are matched.

    Returns:
        The id, ``n_words``, ``n_hit``, the ``spans`` of matched words (``start`` zero-based, ``end`` exclusive), the
        sorted distinct ``items`` with a matching window, and ``contaminated``.
    """
    require_positive(window=window, one_word_in=one_word_in)
    items = _tokenize_docs(benchmark, "item_id", "text").where("size(words) > 0")
    # Short items need a lower guarantee threshold. Rounding down to a power of two limits the winnowing passes.
    guarantee_sql = f"IF(size(words) >= {window}, {window}, shiftleft(1, length(bin(size(words))) - 1))"
    items = stage(
        items.withColumn("guarantee", F.expr(guarantee_sql)),
        guarantees="sort_array(collect_set(guarantee))",
    )
    guarantees = items.measures["guarantees"] or [window]

    item_fingerprints = _extract_fingerprints(items.frame, guarantees, window).where(
        "place IS NOT NULL"
    )
    min_length_sql = f"least(n_words, {window}) AS needed"
    item_fingerprints = item_fingerprints.selectExpr(
        "fingerprint",
        "id AS item",
        min_length_sql,
        "before AS item_before",
        "after AS item_after",
    )
    benchmark_index = stage(item_fingerprints.distinct())

    texts = _tokenize_docs(docs, id_col, text_col).withColumn(
        "guarantee", F.explode(F.lit(guarantees))
    )
    might_match = build_bloom_predicate(
        benchmark_index, "fingerprint", F.col("fingerprint"), _FILTER_BITS_PER_KEY
    )
    row_filter = F.when(
        F.col("place").isNull(), F.col("guarantee") == guarantees[0]
    ).otherwise(might_match)
    candidates = stage_table(
        _extract_fingerprints(texts, guarantees, window)
        .where(row_filter)
        .drop("guarantee")
    ).frame

    matches = lookup_join(
        candidates.where("place IS NOT NULL"), benchmark_index, ["fingerprint"]
    )
    start = F.col("place") - _count_matching_words("before")
    end = F.col("place") + _count_matching_words("after")
    extended = with_materialized_column(matches, "run", F.array(start, end))
    spans = extended.where("run[1] - run[0] >= needed").select("row", "item", "run")
    headers = candidates.where("place IS NULL").select("row", "id", "n_words")
    return _summarize_contamination(
        headers.unionByName(spans, allowMissingColumns=True), one_word_in
    ).withColumnRenamed("id", id_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options: int,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, leaving the other rows unchanged."""
    key = row_key(id_col, text_col)
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    report = find_contamination(texts, benchmark, "key", **options)
    contaminated = stage(
        report.where("contaminated").select("key", "contaminated").distinct()
    )
    return (
        sparse_lookup(keyed(docs, key), contaminated)
        .where("contaminated IS NULL")
        .select("row.*")
    )


def _tokenize_docs(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``id``, a unique ``row`` id, the original-case ``words``, and their case-insensitive hashes ``codes``.

    ASCII-only case folding is much slower, so it is deferred and applied only to the few words around a match.
    """
    words = split_words(F.col(text_col).cast("string"), _SEPARATOR, regex=True)
    tokenized = df.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        words.alias("words"),
    )
    return tokenized.withColumn(
        "codes", F.expr("transform(words, word -> xxhash64(upper(word)))")
    )


def _extract_fingerprints(
    texts: DataFrame, guarantees: list[int], window: int
) -> DataFrame:
    """Return one row per ``fingerprint``, with its start position ``place`` and enough context to cover a window.

    ``after`` holds the words from that position on, and ``before`` holds the preceding words in reverse order.
    Each input row also produces one header row with a null ``place``.
    """
    hash_cases = " ".join(
        f"WHEN {guarantee} THEN {_Winnowing(guarantee).hashes}"
        for guarantee in guarantees
    )
    hashed = texts.withColumn(
        "hashes",
        F.expr(
            f"IF(size(codes) >= guarantee, CASE guarantee {hash_cases} END, array())"
        ),
    )
    # After explode, the steps below use codegen and share the text's arrays; in a lambda they would be interpreted.
    windows = hashed.selectExpr(
        "*",
        "guarantee + size(hashes) - size(words) AS width",
        "explode(sequence(-1, greatest(size(words) - guarantee, -1))) AS first",
    )
    min_hash = F.expr("IF(first < 0, 0, array_min(slice(hashes, first + 1, width)))")
    windows = with_materialized_column(windows, "fingerprint", min_hash)
    # Ties go to the rightmost hash. The selection changes when the incoming hash is the minimum, or the outgoing one was.
    selected = windows.where(
        "first <= 0 OR hashes[first + width - 1] = fingerprint OR hashes[first - 1] < fingerprint"
    )
    position_from_end = "CAST(array_position(reverse(slice(hashes, first + 1, width)), fingerprint) AS INT)"
    return selected.withColumn(
        "place", F.expr(f"IF(first >= 0, first + width - {position_from_end}, NULL)")
    ).selectExpr(
        "id",
        "row",
        "guarantee",
        "CAST(size(words) AS BIGINT) AS n_words",
        "fingerprint",
        "place",
        f"reverse(slice(words, place - least(place, {window - 1}) + 1, least(place, {window - 1}))) AS before",
        f"slice(words, place + 1, {window}) AS after",
    )


def _count_matching_words(direction: str) -> Column:
    """Count the consecutive words shared by the document and the item, in one direction from a fingerprint match."""
    is_equal = F.zip_with(
        direction,
        f"item_{direction}",
        lambda a, b: ascii_lower(a).eqNullSafe(ascii_lower(b)),
    )
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _summarize_contamination(
    headers_and_spans: DataFrame, one_word_in: int
) -> DataFrame:
    """Merge each document's overlapping spans and flag contamination. There are at most a few distinct spans per word."""
    aggregated = headers_and_spans.groupBy("row").agg(
        F.first("id", ignorenulls=True).alias("id"),
        F.max("n_words").alias("n_words"),
        F.collect_set("run").alias("runs"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
    positions_sql = "sort_array(array_distinct(flatten(transform(runs, run -> sequence(run[0], run[1] - 1)))))"
    starts_sql = "filter(hit, (word, i) -> get(hit, i - 1) IS DISTINCT FROM word - 1)"
    ends_sql = "filter(hit, (word, i) -> get(hit, i + 1) IS DISTINCT FROM word + 1)"
    return aggregated.withColumn("hit", F.expr(positions_sql)).selectExpr(
        "id",
        "n_words",
        "CAST(size(hit) AS BIGINT) AS n_hit",
        f"zip_with({starts_sql}, {ends_sql}, (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans",
        "items",
        f"size(hit) > 0 AND {one_word_in}L * size(hit) >= n_words AS contaminated",
    )
