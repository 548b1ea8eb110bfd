"""SparkSession builder with defaults tuned for these jobs.

None of these settings is required for correctness. Results are the same on any session, except that MLlib's seeded
sampling (random forests, k-means and topic models) depends on partitioning, and therefore on the number of cores.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join keys, which avoids an extra pass to detect them.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs and micro-batches repeatedly build and run the same plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Running totals never expire, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tallymill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and the shared directory come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
