"""Input tables and their schemas. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.sources.files import Folder

SCHEMAS = {
    "article_changes": (
        "change_id bigint, article_id string, op string, "
        "changed_at timestamp_ntz, received_at timestamp_ntz, body string"
    ),
    "articles": "article_id string, feed string, published_at timestamp_ntz, body string",
    "corpus_lines": "corpus string, line string",
    "delimited_lines": "sep string, line string",
    "documents": "doc_id bigint, text string",
    "hash_coefficients": "hash_id bigint, coef_a bigint, coef_b bigint",
    "pair_requests": "request_id bigint, store string, id_a string, id_b string",
    "pair_reviews": "review_id bigint, id_a string, id_b string, is_copy boolean",
    "run_settings": (
        "run_id bigint, corpus string, sep string, threshold double, shingle_size int, "
        "hash_count int, band_size int, do_jaccard boolean, do_all_minhash boolean"
    ),
    "shingled_records": "record_id string, n_words int, shingles array<int>",
    "signature_records": "record_id string, signature array<int>",
    "submissions": (
        "submission_id string, batch_id bigint, feed string, "
        "written_at timestamp_ntz, received_at timestamp_ntz, body string"
    ),
}

# Typical size of a Parquet row group, the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 * 1024**2

# A table is considered skewed if its largest file exceeds this multiple of the average bytes per core.
_MAX_FILE_SKEW_FACTOR = 1.75


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    spread: bool = False,
    once_per: str | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Set ``spread`` before expensive per-row work to repartition a table that may have too few row groups to use all
    cores. Large tables and tables split across many files are not repartitioned. ``once_per`` names a
    deduplication key: rows with the same value are treated as redeliveries, and only one is kept.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    dedup_key = [once_per] if once_per else []
    cores = spark.sparkContext.defaultParallelism
    if spread and _needs_repartition(Folder(spark, path), cores):
        df = df.repartition(cores, *dedup_key)
    return df.dropDuplicates(dedup_key) if dedup_key else df


def _needs_repartition(folder: Folder, cores: int) -> bool:
    total_bytes = folder.total_bytes()
    return (
        total_bytes < cores * _ROW_GROUP_BYTES
        and folder.largest_file_bytes() * cores > _MAX_FILE_SKEW_FACTOR * total_bytes
    )
