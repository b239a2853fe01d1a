"""Aggregate events within a date window around each row, without a range join."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.operators.joins import union_all


def summarize_nearby(
    probes: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    *,
    probe_date: str,
    event_date: str,
    days: tuple[int, int],
    value: str,
    into: str,
) -> DataFrame:
    """Return a lookup of event aggregates for each probe, keyed by ``on`` and ``probe_date``.

    The struct column ``into`` holds the ``count``, ``least`` and ``greatest`` of ``value`` over
    events that match the probe's keys and fall ``days[0]`` to ``days[1]`` days after its date.
    Probes with no matching events, or with a null key or date, are omitted.

    Events are pre-aggregated by key and day, so each window partition has at most one row per
    calendar day, regardless of how many events or probes share that key.
    """
    event_days = events.select(
        *on, F.col(event_date).alias("_day"), F.col(value).alias("_value")
    )
    probe_days = probes.filter(_all_not_null([*on, probe_date])).select(
        *on, F.col(probe_date).alias("_day"), F.lit(True).alias("_asked")
    )
    daily_stats = (
        union_all([event_days, probe_days])
        .groupBy(*on, "_day")
        .agg(
            F.count("_value").alias("count"),
            F.min("_value").alias("least"),
            F.max("_value").alias("greatest"),
            F.bool_or("_asked").alias("_asked"),
        )
    )
    date_window = (
        Window.partitionBy(*on).orderBy(F.unix_date("_day")).rangeBetween(*days)
    )
    summary = F.struct(
        F.sum("count").over(date_window).alias("count"),
        F.min("least").over(date_window).alias("least"),
        F.max("greatest").over(date_window).alias("greatest"),
    )
    return (
        daily_stats.withColumn(into, summary)
        .filter(F.col("_asked") & (F.col(into)["count"] > 0))
        .select(*on, F.col("_day").alias(probe_date), into)
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, [F.col(name).isNotNull() for name in columns])
