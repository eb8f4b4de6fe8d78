"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results; they speed up jobs and let Spark clean up unreferenced checkpoints.
SPARK_TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    options = {**SPARK_TUNING_CONF, "spark.ui.enabled": "false", **(settings or {})}
    builder = SparkSession.builder.appName("patronlens").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()
