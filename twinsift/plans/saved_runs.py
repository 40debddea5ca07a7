"""Execute saved run configurations, each against its own corpus."""

from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from twinsift.functions.hashing import fingerprint
from twinsift.operators.comparison import METHODS, find_similar
from twinsift.operators.records import unique_records
from twinsift.operators.report import LINE_ORDER, Report
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import new_scratch_folder, stage
from twinsift.settings import Settings
from twinsift.sources.files import Folder
from twinsift.sources.store import Store

# Number of distinct configurations fetched per batch.
_PAGE_SIZE = 500

_PAIRS_SCHEMA = "id_a string, id_b string, " + ", ".join(
    f"{method} double" for method in METHODS
)
_REPORT_LINES_SCHEMA = "section int, pair string, id_a string, line string"


def run_saved_settings(
    run_settings: DataFrame, lines: DataFrame, output_dir: str, concurrent_runs: int = 8
) -> DataFrame:
    """Execute every valid run in ``run_settings``, and return ``find_similar``'s columns with the ``run_id``.

    The output contains these ``pairs``, one text report per valid run under ``reports``, and the ``rejected`` runs
    with a reason. The number of runs is unbounded. Runs with identical settings are deduplicated into one *job*, and
    jobs run concurrently so that small ones share the cluster.
    """
    spark = run_settings.sparkSession
    scratch_dir = new_scratch_folder(run_settings.sparkSession)
    runs = stage(
        run_settings.withColumn(
            "job", F.hex(fingerprint(*run_settings.drop("run_id").columns))
        )
    )

    # Partition the lines by corpus in a single pass, so that each job reads only its own partition.
    corpora = stage(runs.frame.select("corpus").distinct())
    lookup_join(lines, corpora, ["corpus"], "left_semi").write.partitionBy(
        "corpus"
    ).parquet(f"{scratch_dir}/lines")
    partitioned_lines = spark.read.schema(lines.schema).parquet(f"{scratch_dir}/lines")

    def read_run_results(table: str, schema: str) -> DataFrame:
        """Read a job output table and join each job's rows to its run ids."""
        folders = (
            [f"{scratch_dir}/{table}"] if Folder(spark, scratch_dir).has(table) else []
        )
        results = spark.read.schema(f"{schema}, job string").parquet(*folders)
        return lookup_join(results, runs.select("job", "run_id"), ["job"]).select(
            "run_id", *results.drop("job").columns
        )

    with Store(spark, output_dir).replace() as commit:

        @inheritable_thread_target(spark)
        def run_job(job: Row) -> None:
            try:
                settings = _settings(job)
            except ValueError as error:
                spark.sql("SELECT ? AS reason", [str(error)]).write.parquet(
                    f"{scratch_dir}/rejected/job={job.job}"
                )
                return
            corpus_lines = partitioned_lines.where(F.col("corpus") == job.corpus)
            pairs_dir = f"{scratch_dir}/pairs/job={job.job}"
            records = unique_records(
                corpus_lines, settings.shingle_size, settings.separator
            )
            find_similar(records, settings).write.parquet(pairs_dir)
            report = Report(
                spark.read.schema(_PAIRS_SCHEMA).parquet(pairs_dir), stored=True
            )
            report.sortable_lines().write.parquet(
                f"{scratch_dir}/reports/job={job.job}"
            )

        with ThreadPoolExecutor(concurrent_runs) as pool:
            for jobs in batched(
                runs.frame.dropDuplicates(["job"]).toLocalIterator(), _PAGE_SIZE
            ):
                list(pool.map(run_job, jobs))
        reports = (
            read_run_results("reports", _REPORT_LINES_SCHEMA)
            .orderBy("run_id", *LINE_ORDER)
            .select("run_id", "line")
        )
        reports.write.partitionBy("run_id").text(commit.path("reports"))
        commit.write("rejected", read_run_results("rejected", "reason string"))
        return commit.write("pairs", read_run_results("pairs", _PAIRS_SCHEMA))


def _settings(row: Row) -> Settings:
    if row.corpus is None:
        raise ValueError("corpus is missing")
    return Settings(
        threshold=row.threshold,
        shingle_size=row.shingle_size,
        hash_count=row.hash_count,
        band_size=row.band_size,
        do_jaccard=row.do_jaccard,
        do_all_minhash=row.do_all_minhash,
        separator=row.sep,
    )
