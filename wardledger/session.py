"""Build a Spark session tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single report generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression takes seconds for a 40-column report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only if not already set by the cluster or the caller.
PREFERRED_SETTINGS = {
    # Use a shuffled hash join to avoid sorting the lines when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Adaptive query execution regenerates the plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # The streaming queries never drop late rows, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("wardledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in PREFERRED_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, PREFERRED_SETTINGS[key])
    return spark
