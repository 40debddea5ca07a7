"""Preprocessing queries that convert raw text to tokens, shingles and MinHash signatures."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_materialized_column
from twinsift.functions.formats import comma_list
from twinsift.functions.minhash import HashFamily
from twinsift.functions.text import WHITESPACE_PATTERN
from twinsift.operators import records
from twinsift.operators.signatures import (
    custom_signatures,
    signatures,
    compute_min_hashes_from_coefficients,
    usable_sets,
)
from twinsift.plans.screening import validate_lines
from twinsift.queries.inputs import (
    articles,
    resolve_empty_work_dir,
    shingled_records,
    resolve_work_dir,
)
from twinsift.scaling.staging import new_scratch_folder
from twinsift.settings import Settings
from twinsift.sources.store import Store
from twinsift.sources.tables import read_table
from twinsift.sources.text_files import read_lines, write_lines


def scan_corpus_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the corpus lines to one directory per corpus, then read them back with their corpus name.

    The files mix LF and CRLF line endings, uncompressed and gzipped, to mimic a real input directory.
    """
    export_dir = resolve_empty_work_dir(spark, work_dir)
    lines = read_table(spark, data_dir, "corpus_lines")
    formats = list(product(("\n", "\r\n"), ("none", "gzip")))
    lines_with_format = lines.withColumn("format", F.pmod(F.hash("line"), len(formats)))
    staging_dir = new_scratch_folder(spark)
    lines_with_format.write.partitionBy("format").parquet(staging_dir)
    for format_idx, (line_ending, compression) in enumerate(formats):
        partition_df = (
            spark.read.schema(lines_with_format.schema)
            .parquet(staging_dir)
            .where(f"format = {format_idx}")
        )
        write_lines(
            partition_df,
            export_dir,
            "corpus",
            line_ending=line_ending,
            compression=compression,
        )
    return read_lines(spark, export_dir, "corpus")


def parse_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each valid corpus line into its id, word count and words."""
    parsed = records.parse_records(
        read_table(spark, data_dir, "corpus_lines"), strict=strict
    )
    return parsed.selectExpr(
        "corpus", "id", "n_words", "concat_ws(' ', words) AS words_text"
    )


def tokenize_on_white_space(
    spark: SparkSession, data_dir: str, pattern: str = WHITESPACE_PATTERN
) -> DataFrame:
    """Tokenize each article on ``pattern``, which defaults to whitespace including line feeds and tabs."""
    words = records.tokenize(
        read_table(spark, data_dir, "articles"),
        "article_id",
        "body",
        pattern,
        regex=True,
    )
    return words.selectExpr(
        "id AS article_id", "n_words", "concat_ws(' ', words) AS words_text"
    )


def validate_corpus_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count accepted and quarantined lines per corpus, broken down by quarantine reason."""
    return validate_lines(
        read_table(spark, data_dir, "corpus_lines"),
        resolve_work_dir(spark, work_dir),
        Settings(),
    )


def comparable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that are long enough for a three-word shingle, with their word counts."""
    words = records.tokenize(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return records.drop_short(words, 3).select("id", "n_words")


def shingle_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's three-word shingles in ascending order, or null if the article is too short."""
    shingled = records.shingle(records.tokenize(articles(spark, data_dir)), 3)
    return shingled.select(
        F.col("id").alias("article_id"),
        "n_words",
        F.expr("zeroifnull(array_size(shingles)) AS n_shingles"),
        comma_list("shingles").alias("shingles"),
    )


def minhash_signatures(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute the 100 standard MinHash values per shingle set; write records without shingles to ``set_aside``."""
    valid_df, rejected_df = usable_sets(
        shingled_records(spark, data_dir), strict=strict
    )
    with Store(spark, resolve_work_dir(spark, work_dir)).replace() as transaction:
        transaction.write("set_aside", rejected_df)
    return _explode_signatures(signatures(valid_df, HashFamily.seeded(100)))


def signatures_from_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MinHash values of each shingle set using the hash family in ``hash_coefficients``."""
    valid_df, _ = usable_sets(shingled_records(spark, data_dir))
    coefficients = read_table(spark, data_dir, "hash_coefficients")
    return compute_min_hashes_from_coefficients(
        valid_df, coefficients
    ).withColumnRenamed("id", "record_id")


def signatures_custom_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MinHash values of each shingle set using the custom hash functions x, -x, 2x, 3x and 5x."""
    hash_functions = [
        lambda x: x,
        lambda x: -x,
        lambda x: 2 * x,
        lambda x: 3 * x,
        lambda x: 5 * x,
    ]
    valid_df, _ = usable_sets(shingled_records(spark, data_dir))
    return _explode_signatures(custom_signatures(valid_df, hash_functions))


def _explode_signatures(signatures_df: DataFrame) -> DataFrame:
    # Spark filters on the array before exploding it. Materialize the column to avoid computing each signature twice.
    materialized_df = with_materialized_column(
        signatures_df, "signature", F.col("signature")
    )
    return materialized_df.selectExpr(
        "id AS record_id", "posexplode(signature) AS (pos, min_hash)"
    )
