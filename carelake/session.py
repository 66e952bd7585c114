"""SparkSession factory with defaults tuned for carelake jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed health records are small but expensive to process, so even small inputs should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep jobs with many stages from evicting and recompiling the generated code that those stages share.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables have one partition directory per tenant; listing them on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Loading the ICU tables adds seconds to each JVM's first lower() call; the built-in case mapping is sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the call site of every Column operation makes the rule expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark copies VARIANTs recursively. At the default stack size, a record nested 1,000 levels deep can crash the JVM.
    "spark.driver.defaultJavaOptions": "-Xss16m",
    "spark.executor.defaultJavaOptions": "-Xss16m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``.

    Results do not depend on these settings, so the library also works with an externally created session. For very
    deeply nested records, the JVMs running that session's tasks need the stack size set in ``DEFAULT_SPARK_CONF``.
    """
    builder = SparkSession.builder.appName("carelake").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
