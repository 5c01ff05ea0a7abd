"""SparkSession setup for the CLI and tests. The library accepts any classic session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Default Spark configuration for these jobs. Resource sizing and the master are left to the cluster.
DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh runs several hundred small plans; the default of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with ``DEFAULTS`` and ``overrides``, or reuse the active one."""
    builder = SparkSession.builder.appName("legible")
    return builder.config(map={**DEFAULTS, **(overrides or {})}).getOrCreate()


def require_classic(spark: SparkSession) -> None:
    """Refuse a Spark Connect session, which offers neither file systems nor size estimates."""
    if not hasattr(spark, "sparkContext"):
        raise TypeError(
            "legible needs a classic session, not Spark Connect; use spark-submit"
        )
