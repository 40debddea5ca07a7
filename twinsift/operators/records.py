"""Parse lines or tables into tokenized records and convert them to shingle sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_materialized_column
from twinsift.functions.text import NgramFunction, narrow_hash, shingle_set, split_words
from twinsift.scaling.bloom import build_bloom_predicate
from twinsift.scaling.staging import stage
from twinsift.validation import require_pattern, require_positive


def split_lines(
    lines: DataFrame, sep: Column | str = " ", *, regex: bool = False
) -> DataFrame:
    """Split each ``line``, adding ``has_separator``, ``id`` (the first token, if any), ``words`` and ``n_words``."""
    if regex and isinstance(sep, str):
        require_pattern(lines.sparkSession, sep)
    tokenized = with_materialized_column(
        lines, "_pieces", split_words("line", sep, regex=regex)
    )
    has_separator = (F.rlike if regex else F.contains)("line", F.lit(sep))
    return tokenized.withColumns(
        {
            "has_separator": has_separator,
            "id": F.expr("get(_pieces, 0)"),
            "words": F.expr("slice(_pieces, 2, size(_pieces))"),
            "n_words": F.expr("greatest(size(_pieces) - 1, 0)"),
        }
    ).drop("_pieces")


def parse_records(
    lines: DataFrame,
    sep: Column | str = " ",
    *,
    regex: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Parse each ``line`` into ``id``, ``words`` and ``n_words``, keeping the other columns.

    Lines without the separator are dropped. Separator-only lines are dropped too, or raise an error if ``strict``.
    """
    is_record = F.expr("has_separator AND id IS NOT NULL")
    if strict:
        parse_error = F.raise_error(
            F.format_string("line of separators only: [%s]", "line")
        )
        is_record = F.when(
            F.expr("has_separator AND id IS NULL"), parse_error
        ).otherwise(is_record)
    return split_lines(lines, sep, regex=regex).where(is_record).drop("has_separator")


def unique_records(
    lines: DataFrame,
    shingle_size: int,
    sep: Column | str = " ",
    scope: Sequence[str] = (),
    *,
    regex: bool = False,
) -> DataFrame:
    """Deduplicate by id within ``scope``, keeping the bytewise smallest line that is long enough to shingle.

    Taking the smallest line makes the result independent of file read order. Ids are counted eagerly so that
    only lines whose id may be duplicated need to be shuffled.
    """
    valid_records = drop_short(split_lines(lines, sep, regex=regex), shingle_size)
    key_hash = F.xxhash64(*scope, "id")
    columns = [*scope, "id", "line", "words", "n_words"]
    duplicate_keys = stage(
        valid_records.groupBy(key_hash.alias("key")).count().where("count > 1")
    )
    if not duplicate_keys.rows:
        return valid_records.select(columns)
    maybe_duplicate = build_bloom_predicate(duplicate_keys, "key", key_hash)
    candidates_by_id = valid_records.where(maybe_duplicate).groupBy(*scope, "id")
    min_lines = candidates_by_id.agg(
        F.min(F.struct("line", F.lit(sep).alias("sep"))).alias("least")
    )
    deduplicated = split_lines(
        min_lines.select(*scope, "least.*"),
        sep if isinstance(sep, str) else F.col("sep"),
        regex=regex,
    )
    return (
        valid_records.where(~maybe_duplicate)
        .select(columns)
        .union(deduplicated.select(columns))
    )


def tokenize(
    df: DataFrame,
    id_col: str = "id",
    text_col: str = "body",
    sep: str = " ",
    *,
    regex: bool = False,
) -> DataFrame:
    """Replace the id and text columns with ``id`` (cast to string), ``words`` and ``n_words``."""
    if regex:
        require_pattern(df.sparkSession, sep)
    extra_cols = [
        df[name]
        for name in df.columns
        if name not in (id_col, text_col, "id", "words", "n_words")
    ]
    texts = df.select(
        df[id_col].cast("string").alias("id"), *extra_cols, df[text_col].alias("words")
    )
    return with_materialized_column(
        texts, "words", split_words("words", sep, regex=regex)
    ).withColumn("n_words", F.size("words"))


def drop_short(records: DataFrame, shingle_size: int) -> DataFrame:
    """Drop records too short to form a shingle. They match nothing, not even their exact duplicates."""
    require_positive(shingle_size=shingle_size)
    return records.where(f"n_words >= {shingle_size}")


def explode_ngrams(
    records: DataFrame, size: int, *, whole: bool = True
) -> tuple[DataFrame, list[str]]:
    """Return one row per n-gram of ``size`` words in each record, along with the names of the word columns.

    If ``whole`` is false, an n-gram starts at every word and is padded with nulls past the end of the text.
    This form supports Spark code generation, so it is several times faster than exploding an array of shingles.
    """
    require_positive(shingle_size=size)
    word_cols = [f"word_{position}" for position in range(1, size + 1)]
    slices_sql = ", ".join(
        f"slice(words, {position}, n_words)" for position in range(1, size + 1)
    )
    ngrams = records.selectExpr(
        "*", f"inline(arrays_zip({slices_sql})) AS ({', '.join(word_cols)})"
    ).drop("words")
    return ngrams.where(f"{word_cols[-1]} IS NOT NULL") if whole else ngrams, word_cols


def shingle(
    records: DataFrame, shingle_size: int, run_hash: NgramFunction = narrow_hash
) -> DataFrame:
    """Replace ``words`` with ``shingles``, which is null for records that are too short."""
    return records.withColumn(
        "shingles", shingle_set("words", shingle_size, run_hash)
    ).drop("words")


def shingle_sets(
    records: DataFrame,
    shingle_size: int,
    *extra_cols: str,
    run_hash: NgramFunction = narrow_hash,
) -> DataFrame:
    """Return ``id``, the ``extra_cols`` and ``shingles`` for records long enough to be compared."""
    return shingle(drop_short(records, shingle_size), shingle_size, run_hash).select(
        "id", *extra_cols, "shingles"
    )
