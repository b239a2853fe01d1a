"""Build a Spark session with the settings that the library is tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs run many short queries, which would thrash the codegen cache at its default size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every Column operation slows down planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The Spark UI exposes query plans, which contain the secret date-shift seed.
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("cloakroom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
