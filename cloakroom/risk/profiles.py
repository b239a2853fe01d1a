"""Exact and approximate column statistics, for deciding which columns need a rule."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import column, make_unique_name
from cloakroom.functions.numbers import is_finite
from cloakroom.functions.values import to_text
from cloakroom.operators.cells import COLUMN_NO, USES, CellLayout
from cloakroom.operators.joins import union_all
from cloakroom.settings import SHUFFLE_PARTITIONS
from cloakroom.sources.tables import literal_table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for each ``column_name`` in a single table scan.

    Returns ``row_count``, ``null_count`` and, over the non-null values, ``distinct_count``,
    ``single_count`` (values that occur once) and ``top_count`` (rows with the most frequent value).
    """
    layout = CellLayout(df.schema, df.columns)
    has_value = F.greatest(
        F.lit(False), *[F.col(slot).isNotNull() for slot in layout.slots]
    )
    frequency = F.col(USES)
    statistics = (
        layout.count_values(df)
        .groupBy(COLUMN_NO)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(~has_value, frequency)).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.count_if(has_value & (frequency == 1)).alias("single_count"),
            F.max(F.when(has_value, frequency)).alias("top_count"),
        )
    )
    columns_df = literal_table(
        df.sparkSession, enumerate(df.columns), f"{COLUMN_NO} int, column_name string"
    )
    return columns_df.join(statistics, COLUMN_NO, "left").drop(COLUMN_NO).fillna(0)


def estimate_codes(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """Estimate the number of distinct codes in each column after masking, per group and overall.

    Only one sketch per task, group and column is shuffled, and the overall estimate comes from
    their union. ``scope_name`` is the ``group`` column's name, or ``all``. Null counts as a value.
    """
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.hll_sketch_agg(F.xxhash64(column(name)), _SKETCH_BITS).alias("sketch"),
        )
        for name in columns
    ]
    by_group = (
        df.groupBy(group)
        .agg(F.count("*").alias("row_count"), F.array(*sketches).alias("sketches"))
        .select(F.lit(group).alias("scope_name"), "*")
    )
    merged_sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.hll_union_agg(F.col("sketches")[index]["sketch"]).alias("sketch"),
        )
        for index, name in enumerate(columns)
    ]
    overall = by_group.agg(
        F.lit("all").alias("scope_name"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.array(*merged_sketches).alias("sketches"),
    )
    estimate = F.hll_sketch_estimate("sketch").alias("estimated_codes")
    return (
        union_all([by_group, overall])
        .select("*", F.inline("sketches"))
        .select("column_name", "scope_name", group, "row_count", estimate)
    )


def estimate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate a percentile (``edge``) per ``column_name`` and ``pct``, with exact ``value_count``.

    Only finite values are included, and each percentile is an actual input value. Estimates come
    from a KLL sketch, whose rank error is below 3 / ``sketch_size`` with 99% confidence.
    """
    sketches = {}
    for name in columns:
        value = F.when(is_finite(column(name)), column(name).cast("double"))
        sketches[name] = F.kll_sketch_agg_double(value, sketch_size)
    count = F.kll_sketch_get_n_double("sketch")
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    return (
        _compute_merged_sketches(
            df, sketches, lambda sketch: F.kll_merge_agg_double(sketch, sketch_size)
        )
        .select(
            "column_name",
            count.alias("value_count"),
            F.when(count > 0, quantiles).alias("edges"),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .select(
            "column_name", "pct", "value_count", F.get("edges", "place").alias("edge")
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Return the values common enough to be identified by frequency analysis of their codes.

    Every non-null value that occurs in at least a ``support`` fraction of rows is reported as
    ``original_value`` with its ``column_name``. Values below half that threshold are never
    reported. The error in ``estimated_rows`` is less than ``support`` / 4 of the total row count.
    Requires one scan and shuffles only per-task sketches.
    """
    top_k = F.lit(math.ceil(2 / support) + 1)
    max_tracked = F.lit(math.ceil(12 / support))
    sketches = {}
    for name in columns:
        text = to_text(column(name), df.schema[name].dataType)
        sketches[name] = F.call_function("approx_top_k_accumulate", text, max_tracked)

    def merge_sketches(sketch: Column) -> Column:
        return F.call_function("approx_top_k_combine", sketch, max_tracked)

    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        _compute_merged_sketches(df, sketches, merge_sketches)
        .select(
            "rows",
            "column_name",
            F.inline(top_items).alias("original_value", "estimated_rows"),
        )
        .filter(F.col("original_value").isNotNull())
        .filter(F.col("estimated_rows") >= 0.75 * support * F.col("rows"))
        .drop("rows")
    )


def _compute_merged_sketches(
    df: DataFrame, sketches: Mapping[str, Column], merge_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return the merged ``sketch`` for each ``column_name``, with the total row count in ``rows``.

    The scan runs at full parallelism. Sketches are merged in two stages, so the final task receives
    at most one per column and shuffle partition, regardless of the number of input files.
    """
    bucket_col = make_unique_name("lane", df.columns)
    sketch_cols = [f"sketch{index}" for index in range(len(sketches))]
    agg_exprs = [F.count("*"), *sketches.values()]
    partial_sketches = (
        df.withColumn(
            bucket_col, F.spark_partition_id() % SHUFFLE_PARTITIONS.get(df.sparkSession)
        )
        .groupBy(bucket_col)
        .agg(*agg_exprs)
        .drop(bucket_col)
    )
    merged_sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            merge_fn(F.col(sketch_col)).alias("sketch"),
        )
        for name, sketch_col in zip(sketches, sketch_cols, strict=True)
    ]
    # An empty table produces no buckets, but merging requires at least one sketch.
    return (
        partial_sketches.union(df.limit(0).agg(*agg_exprs))
        .toDF("rows", *sketch_cols)
        .agg(F.sum("rows").alias("rows"), F.array(*merged_sketches).alias("sketches"))
        .select("rows", F.inline("sketches"))
    )
