"""A Spark session tuned for the library's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The most expensive steps apply these defaults in any session that has not set them.
WIDE_PLAN_CONF = {
    # Lets joins on customer and month reuse a partitioning by customer.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Wide projections are split rather than fused into a method too big for the JIT compiler.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# These only affect performance and housekeeping. Results are the same in any session.
_TUNING_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **WIDE_PLAN_CONF,
    # Jobs run the same plans once per fold or batch; this keeps their generated classes cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("holdfast").config(
        map={**_TUNING_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset options. A query keeps the options it started with."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
