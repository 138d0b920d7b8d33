"""SparkSession setup and the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# No job depends on these for correctness; they affect performance on large, skewed input.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Spark 4.1 skips the shuffle after a union of co-partitioned inputs, but misaligns partitions
    # if one input is a reused shuffle. No job here has that plan shape, but custom jobs might.
    "spark.sql.unionOutputPartitioning": "false",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping
    # whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The report alone generates more classes than the default cache size of 100, so each later
    # month or micro-batch would recompile them and lose JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, compiling generated code on an executor triggers remote class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark renders the full plan description for its listeners after every adaptive query stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def require_persistent_catalog(spark: SparkSession) -> None:
    """Raise RuntimeError if the session's catalog is in-memory and would be lost on exit."""
    is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    if is_in_memory and spark.conf.get("spark.sql.catalog.spark_catalog") == "builtin":
        raise RuntimeError(
            "this session's catalog ends with the process; connect a metastore, such as with"
            " --conf spark.sql.catalogImplementation=hive"
        )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured with `SETTINGS`, overridden by `settings`.

    Omit `master` when running under spark-submit, which supplies it.
    """
    builder = SparkSession.builder.appName("vialflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
