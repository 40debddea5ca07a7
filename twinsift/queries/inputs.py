"""Read the input tables and map their columns to the names the library expects."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.scaling.staging import new_scratch_folder
from twinsift.sources.files import Folder
from twinsift.sources.tables import read_table
from twinsift.sources.text_files import write_lines


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if given, otherwise a new scratch folder on shared storage."""
    return new_scratch_folder(spark) if work_dir is None else str(work_dir)


def resolve_empty_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Resolve the work directory and require it to be empty, so exported files do not mix with earlier ones."""
    folder = resolve_work_dir(spark, work_dir)
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    return folder


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the article archive: ``id``, ``feed``, ``published_at`` and ``body``."""
    return read_table(spark, data_dir, "articles", spread=True).withColumnRenamed(
        "article_id", "id"
    )


def article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's change log, renaming ``article_id`` to ``id``."""
    return read_table(spark, data_dir, "article_changes").withColumnRenamed(
        "article_id", "id"
    )


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the texts submitted for checking, deduplicated by id."""
    df = read_table(
        spark, data_dir, "submissions", spread=True, once_per="submission_id"
    )
    return df.withColumnRenamed("submission_id", "id")


def shingled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw, externally computed shingle sets (``id``, ``shingles``), deduplicated by id."""
    df = read_table(spark, data_dir, "shingled_records", once_per="record_id")
    return df.selectExpr("record_id AS id", "shingles")


def signature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw, externally computed signatures (``id``, ``signature``), deduplicated by id."""
    return read_table(
        spark, data_dir, "signature_records", once_per="record_id"
    ).withColumnRenamed("record_id", "id")


def pair_requests(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``request_id``, ``id_a`` and ``id_b`` for the requests whose ids reference the given table."""
    requests = read_table(spark, data_dir, "pair_requests")
    return requests.where(requests["store"] == table_name).drop("store")


def export_corpus_files(spark: SparkSession, data_dir: str) -> str:
    """Export ``corpus_lines`` unchanged to a new folder of text files, for jobs that take file input."""
    folder = new_scratch_folder(spark)
    write_lines(read_table(spark, data_dir, "corpus_lines"), folder)
    return folder
