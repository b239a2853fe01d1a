"""Adaptive range generalization, based on LeFevre et al., "Mondrian Multidimensional K-Anonymity".

A group is split at the lower median of one column, the *axis*, if both halves keep at least ``k``
rows. At depth d, axes d, d + 1, ... are tried in order. Large groups are split with one distributed
sort per depth. Once a group fits in a single task, that task performs its remaining splits locally.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.operators.joins import (
    balanced_join,
    rebalance_if_skewed,
    hot_keys_of_counts,
    union_all,
)
from cloakroom.operators.numbering import add_running_totals
from cloakroom.settings import GROUP_ROWS_PER_TASK
from cloakroom.staging import RollingStage, stage
from cloakroom.tasks import make_task_function


def split_at_medians(
    df: DataFrame, fixed: Sequence[str], axes: Sequence[str], k: int
) -> DataFrame:
    """Group by the ``fixed`` columns and split at medians until no valid split remains.

    The result has one row per final group: the fixed columns, ``<axis>_min`` and ``<axis>_max``
    for each axis, ``split_depth`` and ``row_count``. The axes must not contain null or NaN.
    """
    # Identical rows collapse into one weighted point. The split path, "turns", identifies its group.
    group_cols = [*fixed, "turns"]
    rolling_stage = RollingStage()
    points = rolling_stage.advance(
        df.groupBy(*fixed, *axes)
        .agg(F.count("*").alias("rows"))
        .withColumn("turns", F.lit(""))
    )
    schema = _summarize_groups(points, group_cols, axes).schema
    split_locally = make_task_function(_finish_group, list(fixed), list(axes), k)
    result_dfs = []
    while True:
        large_groups_df = stage(
            points.groupBy(group_cols)
            .agg(F.count("*").alias("points"), F.sum("rows").alias("group_rows"))
            .filter(F.col("points") > GROUP_ROWS_PER_TASK.get(df.sparkSession))
        )
        if large_groups_df.isEmpty():
            return union_all(
                [
                    *result_dfs,
                    points.groupBy(group_cols).applyInArrow(split_locally, schema),
                ]
            )

        find_hot = partial(
            hot_keys_of_counts, large_groups_df, group_cols, F.col("points")
        )
        points = rebalance_if_skewed(points)
        large_group_points = balanced_join(
            points, large_groups_df.drop("points"), group_cols, "inner", find_hot
        )
        splits_df = stage(_choose_splits(large_group_points, group_cols, axes, k))
        joined_df = balanced_join(points, splits_df, group_cols, find_hot=find_hot)

        small_groups = (
            joined_df.filter("is_cut IS NULL")
            .select(points.columns)
            .groupBy(group_cols)
        )
        unsplittable_df = _summarize_groups(
            joined_df.filter("NOT is_cut"), group_cols, axes
        )
        result_dfs.append(
            stage(
                small_groups.applyInArrow(split_locally, schema).unionByName(
                    unsplittable_df
                )
            )
        )
        branch = F.when(
            _get_axis_value(F.col("axis"), axes) <= F.col("median"), "0"
        ).otherwise("1")
        split_points = joined_df.filter("is_cut").withColumn(
            "turns", F.concat("turns", branch)
        )
        points = rolling_stage.advance(split_points.select(points.columns))


def _summarize_groups(
    points: DataFrame, group_cols: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    min_max_exprs = [
        agg_func(axis).alias(f"{axis}_{agg_func.__name__}")
        for axis in axes
        for agg_func in (F.min, F.max)
    ]
    depth = F.max(F.length("turns")).alias("split_depth")
    summary_df = points.groupBy(*group_cols).agg(
        *min_max_exprs, depth, F.sum("rows").alias("row_count")
    )
    return summary_df.drop("turns")


def _get_axis_value(axis_index: Column, axes: Sequence[str]) -> Column:
    """Return a point's value on the given axis as a struct that is sortable for any axis type."""
    return F.struct(
        *[
            F.when(axis_index == i, F.col(name)).alias(name)
            for i, name in enumerate(axes)
        ]
    )


def _choose_splits(
    points: DataFrame, group_cols: Sequence[str], axes: Sequence[str], k: int
) -> DataFrame:
    """Evaluate all axes in one pass and return each group's ``is_cut``, ``axis`` and ``median``."""
    axis = F.col("axis")
    running_total = F.col("rows_up_to")
    total = F.col("group_rows")
    value_counts_df = (
        points.withColumn("axis", F.explode(F.lit(list(range(len(axes))))))
        .groupBy(
            *group_cols,
            "group_rows",
            "axis",
            _get_axis_value(axis, axes).alias("median"),
        )
        .agg(F.sum("rows").alias("rows"))
    )
    total_exprs = {"rows_up_to": F.col("rows")}
    axis_order = F.pmod(axis - F.length("turns"), F.lit(len(axes)))
    valid_split = F.when(
        (running_total >= k) & (total - running_total >= k),
        F.struct(axis_order, axis, "median"),
    )
    return (
        add_running_totals(
            value_counts_df, ["median"], total_exprs, within=[*group_cols, "axis"]
        )
        .filter(
            (2 * running_total >= total) & (2 * (running_total - F.col("rows")) < total)
        )
        .groupBy(*group_cols)
        .agg(F.min(valid_split).alias("cut"))
        .select(
            *group_cols,
            F.col("cut").isNotNull().alias("is_cut"),
            "cut.axis",
            "cut.median",
        )
    )


def _finish_group(
    fixed: list[str], axes: list[str], k: int, points: pa.Table
) -> pa.Table:
    """Perform all remaining splits for a group that fits in one task."""
    ranks = np.stack(
        [pc.rank(points[axis], tiebreaker="dense").to_numpy() for axis in axes]
    )
    start_depth = len(points["turns"][0].as_py())
    partition_ids, depths = _split_all_partitions(
        ranks.astype(np.int64), points["rows"].to_numpy(), start_depth, k
    )
    min_max_aggs = [(axis, agg_name) for axis in axes for agg_name in ("min", "max")]
    partitions = (
        points.append_column("part", pa.array(partition_ids))
        .group_by("part", use_threads=False)
        .aggregate([*min_max_aggs, ("rows", "sum")])
    )
    return pa.table(
        {
            **{name: pa.repeat(points[name][0], len(partitions)) for name in fixed},
            **{
                f"{axis}_{agg_name}": partitions[f"{axis}_{agg_name}"]
                for axis, agg_name in min_max_aggs
            },
            "split_depth": depths[partitions["part"].to_numpy()].astype(np.int32),
            "row_count": partitions["rows_sum"],
        }
    )


def _split_all_partitions(
    ranks: np.ndarray, row_counts: np.ndarray, start_depth: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's final partition id and each partition's depth, using vectorized splits."""
    axis_count, point_count = ranks.shape
    partition_ids = np.zeros(point_count, dtype=np.int64)
    depths = np.full(point_count, start_depth)
    failed_attempts = np.zeros(point_count, dtype=np.int64)
    partition_count = 1
    active = np.arange(point_count)
    while len(active):
        assignments = partition_ids[active]
        sort_key = (
            assignments * (point_count + 1)
            + ranks[
                (depths[assignments] + failed_attempts[assignments]) % axis_count,
                active,
            ]
        )
        order = np.argsort(sort_key)
        active = active[order]
        assignments = assignments[order]
        sort_key = sort_key[order]
        starts = np.flatnonzero(np.diff(assignments, prepend=-1))
        partitions = assignments[starts]
        lengths = np.diff(starts, append=len(assignments))

        prefix_sums = np.concatenate([[0], np.cumsum(row_counts[active])])
        totals = prefix_sums[starts + lengths] - prefix_sums[starts]
        medians = sort_key[
            np.searchsorted(prefix_sums, prefix_sums[starts] + (totals + 1) // 2) - 1
        ]
        lower_counts = (
            prefix_sums[np.searchsorted(sort_key, medians, side="right")]
            - prefix_sums[starts]
        )
        can_split = (lower_counts >= k) & (totals - lower_counts >= k)

        upper_partitions = partition_count + np.cumsum(can_split) - 1
        partition_count += can_split.sum()
        in_upper_half = np.repeat(can_split, lengths) & (
            sort_key > np.repeat(medians, lengths)
        )
        partition_ids[active[in_upper_half]] = np.repeat(upper_partitions, lengths)[
            in_upper_half
        ]
        depths[partitions[can_split]] += 1
        depths[upper_partitions[can_split]] = depths[partitions[can_split]]
        failed_attempts[partitions] = np.where(
            can_split, 0, failed_attempts[partitions] + 1
        )
        active = active[failed_attempts[partition_ids[active]] < axis_count]
    return partition_ids, depths
