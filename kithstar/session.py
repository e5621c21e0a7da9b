"""SparkSession setup and tuning configuration.

The library works in any session. Its settings affect how work is partitioned, never the results.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

HUB_SIZE_KEY = "spark.kithstar.hubSize"
BROADCAST_ROWS_KEY = "spark.kithstar.broadcastRows"
STORE_BUCKETS_KEY = "spark.kithstar.storeBuckets"
BLOCK_ARCS_KEY = "spark.kithstar.blockArcs"

_STARTUP_CONF = {
    # Iterative jobs reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs about a millisecond per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit, whose tuning takes precedence."""
    builder = SparkSession.builder.appName("kithstar").config(
        map=_STARTUP_CONF | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, _DEFAULT_CONF)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for unset config keys and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_hub_threshold(spark: SparkSession) -> int:
    """Return the maximum list length held in one array; keys with longer lists are hubs."""
    return int(spark.conf.get(HUB_SIZE_KEY, "900"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting an id table of known size."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


def get_num_store_buckets(spark: SparkSession) -> int:
    """Return the bucket count for tables in a new keyed store; defaults to one per core."""
    return int(
        spark.conf.get(STORE_BUCKETS_KEY, str(spark.sparkContext.defaultParallelism))
    )


def get_max_edges_per_block(spark: SparkSession) -> int:
    """Return the approximate maximum number of directed edges that one task holds as arrays."""
    return int(spark.conf.get(BLOCK_ARCS_KEY, "8000000"))
