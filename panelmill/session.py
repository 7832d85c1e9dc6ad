"""SparkSession setup tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings do not affect results: the jobs are correct on any session.
DEFAULT_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables are partitioned by month. Listing a few hundred directories on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # A build compiles several hundred classes, and the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Lets tables bucketed by ticker join on (ticker, date) without a shuffle. Spark would also ignore the salt in a
# salted join key, so use this only for sessions that run nothing but the panel jobs.
CO_LOCATED_JOIN_CONFIG = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit."""
    conf = (
        SparkConf()
        .setAppName("panelmill")
        .setAll(list({**DEFAULT_SPARK_CONFIG, **(config or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
