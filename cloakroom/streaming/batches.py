"""Start streaming queries and write their micro-batches exactly once.

On restart, Spark replays the unfinished micro-batch with the same id and rows. A job is idempotent
if each write overwrites whole partitions with data that depends only on the current and previous
batches. A new checkpoint would restart batch ids at 0 and overwrite published batches, so a table
accepts batches only from the checkpoint that first wrote to it.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cloakroom.sources.tables import (
    drop_partitions,
    ensure_table,
    quote_identifier,
    insert_rows,
    literal_table,
    list_partitions,
    read_table,
    set_table_properties,
    table_exists,
    get_table_properties,
)
from cloakroom.staging import staging_scope

BATCH_ID = "batch_id"

_QUERY_ID_TABLE_PROPERTY = "cloakroom.query_id"
_QUERY_ID_LOCAL_PROPERTY = "sql.streaming.queryId"
_OVERWRITE_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies its session config on startup, so query starts are serialized across threads.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def to_table(self, stream_df: DataFrame, table: str) -> StreamingQuery:
        """Append a stream to a table using Spark's built-in exactly-once sink."""
        with _stream_defaults(stream_df.sparkSession):
            return self._writer(stream_df).toTable(quote_identifier(table))

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its id, then clean up any staged data."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staging_scope():
                handler(batch_df, batch_id)

        with _stream_defaults(stream_df.sparkSession):
            return self._writer(stream_df).foreachBatch(process_batch).start()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


def replace_partitions(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``df``, creating the table if needed."""
    spark = df.sparkSession
    ensure_table(spark, table, df.schema, partition_by)
    _claim_table_ownership(spark, table)
    with _override_conf(spark, _OVERWRITE_MODE_CONF, "dynamic"):
        insert_rows(df, table, overwrite=True)


def overwrite_batch(
    df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch to a table, overwriting any previous attempt at that batch."""
    replace_partitions(
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("long")),
        table,
        [*partition_by, BATCH_ID],
    )


def read_previous_batches(
    spark: SparkSession,
    table: str,
    batch_id: int,
    schema: StructType | str,
    since: int = 0,
) -> DataFrame:
    """Return the rows written by previous batches, or no rows if the table does not exist."""
    if not table_exists(spark, table):
        return literal_table(spark, [], schema)
    in_batch_range = F.col(BATCH_ID).between(since, batch_id - 1)
    return read_table(spark, table).filter(in_batch_range).drop(BATCH_ID)


def list_batch_partitions(spark: SparkSession, table: str) -> list[dict[str, int]]:
    """Return partition specs with integer values, or an empty list if the table does not exist."""
    partitions = list_partitions(spark, table) if table_exists(spark, table) else []
    return [
        {name: int(value) for name, value in partition.items()}
        for partition in partitions
    ]


def drop_batches(
    spark: SparkSession, table: str, partitions: Sequence[dict[str, int]]
) -> None:
    """Drop partitions that are no longer needed, even by a retry of the current batch."""
    specs = [
        {name: str(value) for name, value in partition.items()}
        for partition in partitions
    ]
    drop_partitions(spark, table, specs)


def _claim_table_ownership(spark: SparkSession, table: str) -> None:
    """Claim a table for the running query, whose id is stable for the life of its checkpoint."""
    query_id = spark.sparkContext.getLocalProperty(_QUERY_ID_LOCAL_PROPERTY)
    owner = get_table_properties(spark, table).get(_QUERY_ID_TABLE_PROPERTY)
    if owner is None:
        set_table_properties(spark, table, {_QUERY_ID_TABLE_PROPERTY: query_id})
    elif owner != query_id:
        raise RuntimeError(
            f"{table} is written from another checkpoint; resume from that one"
        )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset session configs to a query started inside the block.

    State never expires here, so it is stored off-heap in RocksDB. File listing uses one task per
    core instead of Spark's default of one per file.
    """
    num_cores = str(spark.sparkContext.defaultParallelism)
    with (
        _query_start_lock,
        _override_conf(
            spark,
            _STATE_STORE_CONF,
            spark.conf.get(_STATE_STORE_CONF, _ROCKSDB_PROVIDER),
        ),
        _override_conf(
            spark,
            _LISTING_PARALLELISM_CONF,
            spark.conf.get(_LISTING_PARALLELISM_CONF, num_cores),
        ),
    ):
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
