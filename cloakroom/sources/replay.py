"""Replay a stored table as a stream, to backfill or test a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloakroom.functions.names import column


def split_into_deliveries(
    df: DataFrame, key: str, num_deliveries: int = 2
) -> list[DataFrame]:
    """Hash-partition rows by ``key`` into ``num_deliveries`` DataFrames, ignoring event time."""
    delivery_id = F.pmod(F.xxhash64(column(key)), F.lit(num_deliveries))
    return [df.filter(delivery_id == index) for index in range(num_deliveries)]


def replay(
    df: DataFrame,
    key: str,
    landing_path: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = 2,
    batch_bytes: int = 256 * 1024**3,
) -> None:
    """Write ``df`` to ``landing_path`` one delivery at a time, running the job after each write.

    ``start_query`` receives the stream and must start a query that stops after processing all
    available data. Each subsequent delivery therefore restarts the job from its checkpoint. A
    delivery larger than ``batch_bytes`` is processed in multiple micro-batches.
    """
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    for delivery_df in split_into_deliveries(df, key, num_deliveries):
        delivery_df.write.mode("append").parquet(landing_path)
        start_query(reader.parquet(landing_path)).awaitTermination()
