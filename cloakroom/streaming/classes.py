"""Monitor a stream for equivalence classes (rows sharing quasi-identifiers) with too few people."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloakroom.operators.joins import balanced_join, null_safe_join
from cloakroom.sources.tables import read_table
from cloakroom.staging import stage
from cloakroom.streaming.batches import (
    BATCH_ID,
    StreamRun,
    drop_batches,
    read_previous_batches,
    overwrite_batch,
    replace_partitions,
    list_batch_partitions,
)


@dataclass(frozen=True)
class KAnonymityFilter:
    """Buffers rows until their class has ``k`` people, then publishes them and all its later rows.

    An equivalence class can accumulate any number of rows from fewer than ``k`` people, so pending
    rows are stored in a table rather than in a single task's state.

    Attributes:
        output: Table of published rows, without the ``person`` column.
        held: Table of rows pending after the latest batch and, to support retries, after the
            previous one. Restrict access: these rows retain the ``person`` column.
        opened: Table of equivalence classes that have reached ``k`` people.
    """

    telling: Sequence[str]
    person: str
    k: int
    output: str
    held: str
    opened: str

    def start(self, stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(stream_df, self._admit)

    def waiting(self, spark: SparkSession) -> DataFrame:
        """Return the rows that are still pending release."""
        last_batch_id = max(
            (
                partition[BATCH_ID]
                for partition in list_batch_partitions(spark, self.held)
            ),
            default=0,
        )
        pending_df = (
            read_table(spark, self.held)
            .filter(F.col(BATCH_ID) == last_batch_id)
            .drop(BATCH_ID)
        )
        # A batch that releases every row writes no pending partition, so the latest may be stale.
        released_classes_df = (
            read_table(spark, self.opened)
            .filter(F.col(BATCH_ID) > last_batch_id)
            .drop(BATCH_ID)
        )
        return balanced_join(pending_df, released_classes_df, self.telling, "left_anti")

    def _admit(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        quasi_identifiers = list(self.telling)
        staged_df = stage(batch_df)
        pending_df = read_previous_batches(
            spark, self.held, batch_id, staged_df.schema, since=batch_id - 1
        )
        previous_classes_df = read_previous_batches(
            spark, self.opened, batch_id, staged_df.select(quasi_identifiers).schema
        )

        candidates_df = staged_df.unionByName(pending_df)
        eligible_classes_df = (
            candidates_df.groupBy(quasi_identifiers)
            .agg(F.count_distinct(self.person).alias("people"))
            .filter(F.col("people") >= self.k)
        )
        new_classes_df = stage(
            null_safe_join(
                eligible_classes_df.select(quasi_identifiers),
                previous_classes_df,
                quasi_identifiers,
                "left_anti",
            )
        )
        released_classes_df = previous_classes_df.unionByName(new_classes_df)
        released_df = balanced_join(
            candidates_df, released_classes_df, quasi_identifiers, "left_semi"
        )

        overwrite_batch(released_df.drop(self.person), self.output, batch_id)
        overwrite_batch(
            balanced_join(
                candidates_df, released_classes_df, quasi_identifiers, "left_anti"
            ),
            self.held,
            batch_id,
        )
        overwrite_batch(new_classes_df, self.opened, batch_id)
        partitions = list_batch_partitions(spark, self.held)
        drop_batches(
            spark,
            self.held,
            [
                partition
                for partition in partitions
                if partition[BATCH_ID] < batch_id - 1
            ],
        )


def report_exposure(
    stream_df: DataFrame,
    *,
    period: str,
    group: str,
    telling: Sequence[str],
    person: str,
    tallies: str,
    report: str,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain a ``report`` of re-identifiable row counts per ``period`` and ``group``.

    A row is exposed if its equivalence class has fewer than two people. The min and max person id
    are enough to detect this, so the restricted ``tallies`` table stores one small row per batch
    and class. Each batch recomputes only the affected periods, however late its rows arrive.
    """
    class_cols = [period, group, *telling]

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats_df = batch_df.groupBy(class_cols).agg(
            F.count("*").alias("rows"),
            F.min(person).alias("low"),
            F.max(person).alias("high"),
        )
        overwrite_batch(
            batch_stats_df.hint("rebalance", period), tallies, batch_id, [period]
        )

        stats_df = read_table(batch_df.sparkSession, tallies)
        affected_periods = (
            stats_df.filter(F.col(BATCH_ID) == batch_id)
            .select(period)
            .distinct()
            .collect()
        )
        is_affected = (
            F.col(period).isin([row[period] for row in affected_periods])
            | F.col(period).isNull()
        )
        exposed_count = F.when(
            F.min("low").eqNullSafe(F.max("high")), F.sum("rows")
        ).otherwise(0)
        report_df = (
            stats_df.filter(is_affected)
            .groupBy(class_cols)
            .agg(F.sum("rows").alias("rows"), exposed_count.alias("exposed"))
            .groupBy(period, group)
            .agg(
                F.sum("rows").alias("row_count"),
                F.count("*").alias("class_count"),
                F.sum("exposed").alias("exposed_rows"),
            )
        )
        replace_partitions(report_df.hint("rebalance", period), report, [period])

    return run.for_each_batch(stream_df, update_report)
