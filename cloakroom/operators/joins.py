"""Skew-aware equi-joins, for data where one key (or null) accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which excludes the common case of joining a table to its own aggregate. This module salts hot keys
instead. The choice of hot keys affects only load balancing, never the result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import (
    ROW_ID,
    column,
    make_helper_names,
    make_unique_name,
)
from cloakroom.operators.bitmaps import apply_bloom_filter
from cloakroom.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from cloakroom.staging import stage

# Maps the hash of each hot key to its row count.
HotKeys = Mapping[int, float]

# Expected number of sampled rows for a key that is exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100

# Use several salts per shuffle partition, since salted keys hash to partitions at random.
_SALTS_PER_PARTITION = 4

# A partition is skewed if it has more than this many times the average number of rows per core.
_SKEW_FACTOR = 2

# Join types that never return unmatched lookup rows, so the lookup is safe to replicate.
_ONE_SIDED_JOINS = ("left", "inner", "left_semi", "left_anti")


class Spread(NamedTuple):
    """A table's total row count and the row count of its largest partition."""

    rows: int
    fullest: int

    @classmethod
    def of(cls, df: DataFrame) -> "Spread":
        """Count rows without reading any columns. For Parquet, only footers are read."""
        counts = df.select().groupBy(F.spark_partition_id()).count()
        total_rows, max_partition_rows = counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        return cls(total_rows or 0, max_partition_rows or 0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rebalance_if_skewed(
    df: DataFrame, partition_stats: Spread | None = None
) -> DataFrame:
    """Apply a round-robin repartition if any partition is skewed.

    Identical rows compress so well that a third of a table can end up in a single input split,
    which a partition-based salt cannot divide. Spark's round-robin can, and is safe to retry.
    """
    spark = df.sparkSession
    total_rows, max_partition_rows = partition_stats or Spread.of(df)
    cores = spark.sparkContext.defaultParallelism
    threshold = HOT_KEY_ROWS.get(spark)
    if (
        max_partition_rows < threshold
        or max_partition_rows <= _SKEW_FACTOR * total_rows / cores
    ):
        return df
    return df.repartition(
        min(max(cores, total_rows // threshold), SHUFFLE_PARTITIONS.get(spark))
    )


def hot_keys_of_counts(counts: DataFrame, on: Sequence[str], rows: Column) -> HotKeys:
    """Return the hot keys from ``counts``, which has one row per key with its count in ``rows``.

    The number of keys is capped at the salt budget, so any key beyond the cap has at most one
    salt's share of the rows.
    """
    top_keys = (
        counts.select(_key_hash(on).alias("key_hash"), rows.alias("key_rows"))
        .filter(F.col("key_rows") >= HOT_KEY_ROWS.get(counts.sparkSession))
        .orderBy(F.desc("key_rows"))
        .limit(_get_salt_budget(counts))
    )
    return dict(top_keys.collect())


def hot_keys(df: DataFrame, on: Sequence[str]) -> HotKeys:
    """Estimate the hot keys of ``df`` from a sample, to avoid shuffling all of its keys."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS.get(df.sparkSession))
    count_col = make_unique_name("seen", on)
    keys = [column(name) for name in on]
    counts = (
        df.select(keys)
        .sample(fraction, seed=0)
        .groupBy(keys)
        .agg(F.count("*").alias(count_col))
    )
    return hot_keys_of_counts(counts, on, column(count_col) / fraction)


def is_hot_key(on: Sequence[str], hot_counts: HotKeys) -> Column:
    return _key_hash(on).isin(list(hot_counts))


def balanced_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    find_hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``lookup``, which has few rows per key.

    The join is null-safe; filter null keys out of ``lookup`` if they should not match. Both sides
    must have the same key types. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    The lookup is broadcast if it fits Spark's broadcast threshold; otherwise this falls back to
    ``salted_join``.
    """
    if how in _ONE_SIDED_JOINS and _is_broadcastable(lookup):
        return null_safe_join(rows, F.broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, how, find_hot)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    find_hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across tasks.

    Detecting hot keys evaluates ``rows``. If that is expensive, pass a cheaper ``find_hot``
    callback and call ``rebalance_if_skewed`` on the source of the rows yourself.
    """
    if how not in _ONE_SIDED_JOINS:
        raise ValueError(f"a {how} join cannot be salted")
    hot_counts = find_hot() if find_hot else hot_keys(rows, on)
    if not hot_counts:
        return null_safe_join(rows, lookup, on, how)
    salt = make_unique_name("salt", rows.columns + lookup.columns)
    rows, lookup = _salt_hot_keys(
        rows if find_hot else rebalance_if_skewed(rows), lookup, on, hot_counts, salt
    )
    return null_safe_join(rows, lookup, [*on, salt], how).drop(salt)


def skew_aware_inner_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a null-safe inner join where either side may have hot keys."""
    if _is_broadcastable(right):
        return null_safe_join(left, F.broadcast(right), on, "inner")
    salt = make_unique_name("right_salt", left.columns + right.columns)
    right, left = _salt_hot_keys(
        rebalance_if_skewed(right), left, on, hot_keys(right, on), salt
    )
    return balanced_join(left, right, [*on, salt], "inner").drop(salt)


def stage_matching_rows(
    stored_df: DataFrame, batch_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Stage the rows of a large table whose keys occur in ``batch_df``, using null-safe matching.

    The batch's distinct keys, or a Bloom filter built from them, filter the rows during the scan,
    which avoids a full shuffle of the large table.
    """
    keys = batch_df.select(*map(column, on))
    keys = keys if _is_broadcastable(keys) else stage(keys.distinct())
    return stage(
        balanced_join(prefilter_by_keys(stored_df, keys, on), keys, on, "left_semi")
    )


def prefilter_by_keys(
    stored_df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most unmatched rows with a Bloom filter if ``keys`` is too large to broadcast."""
    return (
        stored_df
        if _is_broadcastable(keys)
        else apply_bloom_filter(stored_df, keys, on)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys.

    Row ids are never null, so they use plain equality, which lets Spark reuse an existing
    partitioning.
    """
    aliases = make_helper_names("key", on, left.columns + right.columns)
    conditions = [
        (
            column(name) == column(alias)
            if name == ROW_ID
            else column(name).eqNullSafe(column(alias))
        )
        for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate fits ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _get_salt_budget(df: DataFrame) -> int:
    return _SALTS_PER_PARTITION * SHUFFLE_PARTITIONS.get(df.sparkSession)


def _key_hash(on: Sequence[str]) -> Column:
    return F.xxhash64(*[column(name) for name in on])


def _salt_hot_keys(
    skewed: DataFrame,
    replicated: DataFrame,
    on: Sequence[str],
    hot_counts: HotKeys,
    salt: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``skewed`` and copy the matching rows of ``replicated`` to each salt.

    The salt is derived from a row's input partition id. Unlike a random or positional salt, it
    stays the same when a retried task receives its rows in a different order.
    """
    num_salts = _salt_count(on, hot_counts, _get_salt_budget(skewed))
    return (
        skewed.withColumn(salt, F.spark_partition_id() % num_salts),
        replicated.withColumn(salt, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def _salt_count(on: Sequence[str], hot_counts: HotKeys, budget: int) -> Column:
    """Allocate ``budget`` salts to hot keys by row count, rounding each up to a power of two.

    This creates fewer than 2 * ``budget`` replicas in total, so a small lookup stays small.
    """
    hot_rows = sum(hot_counts.values())
    keys_by_count = defaultdict(list)
    for key_hash, rows in hot_counts.items():
        keys_by_count[
            1 << (math.ceil(budget * rows / hot_rows) - 1).bit_length()
        ].append(key_hash)
    count_expr = F.lit(1)
    for num_salts, key_hashes in sorted(keys_by_count.items()):
        count_expr = F.when(_key_hash(on).isin(key_hashes), num_salts).otherwise(
            count_expr
        )
    return count_expr
