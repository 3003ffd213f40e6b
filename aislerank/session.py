"""SparkSession builders tuned for performance. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# A job runs hundreds of small query plans, many of which repeat in every training epoch.
_COMMON_CONF = {
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
# Page faults on new allocations are slow on VMs, so the JVM and Python workers reuse memory.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xmn1g"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)
_MEMORY_REUSE_CONF = {
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(256 << 20),
}
# Inputs are small in local mode, so use smaller file splits and memory pages.
_LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.buffer.pageSize": "2m",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **_MEMORY_REUSE_CONF,
}


def session() -> SparkSession:
    """Get or create a session whose master and resources are set by `spark-submit`."""
    return (
        SparkSession.builder.appName("aislerank").config(map=_COMMON_CONF).getOrCreate()
    )


def local_session(
    cores: int | str = "*",
    memory: str = "6g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session, applying `settings` as Spark config overrides."""
    config = {
        **_COMMON_CONF,
        **_LOCAL_CONF,
        "spark.driver.memory": memory,
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("aislerank").master(f"local[{cores}]")
    return builder.config(map=config).getOrCreate()
