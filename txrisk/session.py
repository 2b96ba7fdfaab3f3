"""SparkSession setup for the CLI and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# These apply unless the cluster or the caller sets them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile longer methods, which codegen often produces for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_STATIC_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("txrisk").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    configure_adaptive_broadcast(spark)
    return spark


def configure_adaptive_broadcast(spark: SparkSession) -> None:
    """Base broadcast joins on AQE runtime statistics only, unless a static threshold is already set.

    Spark severely underestimates the size of a two-column projection of a wide, sparse table.
    """
    if spark.conf.get(_STATIC_BROADCAST_THRESHOLD_KEY, None) is None:
        spark.conf.set(
            _ADAPTIVE_BROADCAST_THRESHOLD_KEY,
            spark.conf.get(_ADAPTIVE_BROADCAST_THRESHOLD_KEY, "32m"),
        )
        spark.conf.set(_STATIC_BROADCAST_THRESHOLD_KEY, "-1")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent actions concurrently, submitted in the given order, and return their results.

    This overlaps the short final stages of one action with the scans of another. Actions inherit the
    calling thread's job group and tags, so cancelling the caller's jobs cancels these too.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
