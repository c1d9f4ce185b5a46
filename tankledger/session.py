"""SparkSession builders tuned for tankledger jobs. These settings do not affect results."""

import sys

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Daily steps reuse the same plans, whose generated code exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_CLUSTER_DEFAULTS = {
    # AQE coalesces small shuffle partitions but cannot compensate for too few, so start high.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one entry per player and is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def cluster_session() -> SparkSession:
    """A session whose master, resources and `spark.checkpoint.dir` come from `spark-submit`."""
    spark = (
        SparkSession.builder.appName("tankledger").config(map=_SETTINGS).getOrCreate()
    )
    for name, value in _CLUSTER_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def local_session(cores: int, driver_memory: str = "8g") -> SparkSession:
    """Return a local-mode session."""
    settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": driver_memory,
        "spark.sql.shuffle.partitions": str(cores),
        # Use the parallel GC for batch throughput. Without its native library, Hadoop spawns a process for each
        # local file it writes, and vfork is the fastest launch mechanism on Linux.
        "spark.driver.defaultJavaOptions": (
            "-XX:+UseParallelGC"
            + " -Djdk.lang.Process.launchMechanism=VFORK" * (sys.platform == "linux")
        ),
    }
    return (
        SparkSession.builder.appName("tankledger")
        .config(map=_SETTINGS | settings)
        .getOrCreate()
    )
