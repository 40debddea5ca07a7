"""SparkSession builders for the CLI and tests. The library itself works with any session."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single search compiles more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
}

# Tuned for single-machine throughput. The huge pages flag is ignored on systems without them.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:+UseTransparentHugePages"
)


def session_builder() -> SparkSession.Builder:
    """Return a session builder that leaves the master and resource settings to ``spark-submit``."""
    return SparkSession.builder.appName("twinsift").config(map=_DEFAULT_SPARK_CONF)


def local_builder(cores: int = 8, memory: str = "8g") -> SparkSession.Builder:
    """Return a local-mode session builder with one shuffle partition per core."""
    return (
        session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", _LOCAL_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.autoBroadcastJoinThreshold", "64m")
    )
