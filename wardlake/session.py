"""Spark session setup tuned for these jobs. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs that can only be set at session startup.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A streaming query reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.enabled": "false",
}

TUNING_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which codegen for the widest segment tables would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Display timestamps in the time zone that the KPIs use for month and hour calculations.
    "spark.sql.session.timeZone": "UTC",
}

# Feeds arrive as many small files. Spark defaults to one listing task per file, but one per core is enough.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def build_session(
    app_name: str = "wardlake", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``spark-submit`` configs and ``overrides`` take precedence over ``TUNING_SETTINGS``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    listing_settings = {
        LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (TUNING_SETTINGS | listing_settings).items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already configures it.

    Executors and their Python workers retain the memory allocated for their largest batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
