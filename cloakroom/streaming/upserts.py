"""Upsert a change feed into a de-identified table of current records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloakroom.custody.feed import ChangeFeed
from cloakroom.functions.names import column
from cloakroom.plans.release import apply_row_rules
from cloakroom.plans.spec import DeidSpec, Rule
from cloakroom.sources.tables import quote_identifier, read_table
from cloakroom.staging import stage
from cloakroom.streaming.batches import (
    BATCH_ID,
    StreamRun,
    drop_batches,
    overwrite_batch,
    replace_partitions,
    list_batch_partitions,
)
from cloakroom.streaming.codes import validate_unseeded_spec, mask_batch

SHARD = "shard"


def upsert_change_feed(
    stream_df: DataFrame,
    spec: DeidSpec,
    feed: ChangeFeed,
    *,
    dictionary: str,
    state: str,
    output: str,
    run: StreamRun,
    codes_per_shard: int = 10_000_000,
) -> StreamingQuery:
    """Upsert each micro-batch into ``output``, which holds the latest version of each active record.

    The restricted ``state`` table stores only the latest change per record, including tombstones,
    so a late-arriving older version never overwrites a newer one.

    Both tables are range-partitioned by the key's code, and a batch rewrites only affected shards.
    Codes are assigned in arrival order, so changes to recent records affect few shards.
    """
    validate_unseeded_spec(spec, stream_df)
    spec.require(feed.key, Rule.MASK)
    for name in (feed.version, feed.sequence, feed.deleted):
        spec.require(name, Rule.NONE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        masked_df = mask_batch(
            stage(feed.winners(batch_df)), spec.masked, dictionary, batch_id
        )
        shard = F.floor(column(feed.key) / codes_per_shard)
        changes_df = apply_row_rules(masked_df, spec).withColumn(SHARD, shard)
        affected_shards = _collect_shard_ids(changes_df)
        latest_df = _update_state(changes_df, affected_shards, feed, state, batch_id)

        active_df = latest_df.filter(~column(feed.deleted)).drop(
            feed.version, feed.deleted
        )
        replace_partitions(active_df.hint("rebalance", SHARD), output, [SHARD])
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        for empty_shard in affected_shards - _collect_shard_ids(active_df):
            batch_df.sparkSession.sql(
                f"INSERT OVERWRITE {quote_identifier(output)} PARTITION ({SHARD} = {empty_shard})"
                " SELECT * FROM {nothing}",
                nothing=active_df.drop(SHARD).filter(F.lit(False)),
            )

    return run.for_each_batch(stream_df, upsert_batch)


def _update_state(
    changes_df: DataFrame,
    affected_shards: set[int],
    feed: ChangeFeed,
    state: str,
    batch_id: int,
) -> DataFrame:
    """Merge changes into the latest state of their shards, then write and return the new state.

    Each shard's previous state is retained in case the batch is retried. Older states are dropped.
    """
    spark = changes_df.sparkSession
    previous_partitions = [
        partition
        for partition in list_batch_partitions(spark, state)
        if partition[BATCH_ID] < batch_id
    ]
    last_batch_by_shard = dict(
        sorted(
            (partition[SHARD], partition[BATCH_ID]) for partition in previous_partitions
        )
    )
    if partitions_to_read := [
        f"{shard}/{last_batch_by_shard[shard]}"
        for shard in affected_shards & last_batch_by_shard.keys()
    ]:
        previous_state_df = read_table(spark, state).filter(
            F.concat_ws("/", SHARD, BATCH_ID).isin(partitions_to_read)
        )
        changes_df = changes_df.unionByName(previous_state_df.drop(BATCH_ID))
    overwrite_batch(
        feed.winners(changes_df).hint("rebalance", SHARD), state, batch_id, [SHARD]
    )
    stale_partitions = [
        partition
        for partition in previous_partitions
        if partition[BATCH_ID] < last_batch_by_shard[partition[SHARD]]
    ]
    drop_batches(spark, state, stale_partitions)
    return read_table(spark, state).filter(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)


def _collect_shard_ids(df: DataFrame) -> set[int]:
    return {row[SHARD] for row in df.select(SHARD).distinct().collect()}
