"""Equivalence class privacy metrics: k-anonymity, l-diversity and t-closeness.

An equivalence class is a group of rows with the same values in the quasi-identifier columns
(``quasi_ids``), the attributes that an attacker might know.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.operators.joins import balanced_join, union_all
from cloakroom.operators.numbering import add_running_totals
from cloakroom.staging import stage


def compute_class_size_distribution(
    df: DataFrame, quasi_ids: Sequence[str]
) -> DataFrame:
    """Count classes and rows per ``class_size`` for every non-empty subset of ``quasi_ids``."""
    subsets = [
        list(subset)
        for size in range(len(quasi_ids))
        for subset in combinations(quasi_ids, size + 1)
    ]
    column_set = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in quasi_ids]
    )
    return (
        df.groupBy(*quasi_ids)
        .count()
        .groupingSets(subsets, *quasi_ids)
        .agg(column_set.alias("column_set"), F.sum("count").alias("class_size"))
        .groupBy("column_set", "class_size")
        .agg(F.count("*").alias("class_count"), F.sum("class_size").alias("row_count"))
    )


def compute_l_diversity(
    df: DataFrame, quasi_ids: Sequence[str], sensitive_col: str
) -> DataFrame:
    """Compute l-diversity metrics per class over the non-null values of ``sensitive_col``.

    ``top_value`` is the mode, with ties broken by the smallest value. ``effective_values`` is the
    exponential of the entropy: the number of equally likely values that has the same entropy.
    """
    count, total = F.col("count"), F.sum("count")
    effective_values = total * F.exp(-F.sum(count * F.log(count)) / total)
    return (
        df.filter(F.col(sensitive_col).isNotNull())
        .groupBy(*quasi_ids, sensitive_col)
        .count()
        .groupBy(*quasi_ids)
        .agg(
            total.alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.min_by(sensitive_col, F.struct(-count, sensitive_col)).alias("top_value"),
            (F.max(count) / total).alias("top_share"),
            _clamp(effective_values, F.lit(1.0), F.count("*")).alias(
                "effective_values"
            ),
        )
    )


def compute_t_closeness(
    df: DataFrame, quasi_ids: Sequence[str], sensitive_col: str
) -> DataFrame:
    """Return each class's ``row_count`` and ``distance`` (0 to 1) from the global distribution.

    Uses the ordered earth mover's distance of Li et al., "t-Closeness" (2007): the absolute
    difference between the class and global cumulative distribution functions (CDFs), summed over
    the m distinct values and divided by m - 1.

    This avoids a cross join of classes and values. A class's CDF is constant between its own
    values, while the global CDF is increasing, so they cross at most once per segment. Each
    segment's sum is derived from the area under the global CDF at its endpoints and at the
    crossing. Rows are pre-aggregated, so a class's window holds one row per distinct value;
    bucket ``sensitive_col`` beforehand to keep it small.
    """
    non_null_df = df.filter(F.col(sensitive_col).isNotNull())
    counts_df = stage(
        non_null_df.groupBy(*quasi_ids, F.col(sensitive_col).alias("value")).count()
    )
    total_rows, num_values = counts_df.agg(
        F.sum("count"), F.count_distinct("value")
    ).first()
    global_cdf_df = _compute_global_cdf(counts_df, total_rows)

    class_window = Window.partitionBy(*quasi_ids)
    ordered_window = class_window.orderBy("value")
    class_values_df = balanced_join(
        counts_df, global_cdf_df.select("value", "point"), ["value"]
    )
    segments_df = class_values_df.select(
        *quasi_ids,
        "count",
        (F.sum("count").over(ordered_window) / F.sum("count").over(class_window)).alias(
            "share"
        ),
        F.col("point").alias("start"),
        F.lead("point").over(ordered_window).alias("end"),
    )
    # Sort segments and global CDF points together by share. The running totals then give each
    # segment the count and area of the points at or below its share, which locates the crossing.
    is_point = F.col("start").isNull()
    combined_df = union_all([segments_df, global_cdf_df.select("share")]).withColumn(
        "is_stretch", ~is_point
    )
    crossing_exprs = {
        "topped_values": is_point.cast("long"),
        "topped_area": F.when(is_point, F.col("share")).otherwise(0.0),
    }
    crossings_df = add_running_totals(
        combined_df, ["share", "is_stretch"], crossing_exprs
    ).filter("is_stretch")

    # A class's CDF is 0 below its first value, so the difference there is the global CDF's area.
    total_abs_diff = F.min("start.area") + F.sum(_segment_cdf_distance())
    distance = total_abs_diff / (num_values - 1) if num_values > 1 else F.lit(0.0)
    return crossings_df.groupBy(*quasi_ids).agg(
        F.sum("count").alias("row_count"),
        _clamp(distance, F.lit(0.0), F.lit(1.0)).alias("distance"),
    )


def _compute_global_cdf(counts_df: DataFrame, total_rows: int | None) -> DataFrame:
    """Return the global CDF at each distinct value as ``share``.

    ``point`` holds the number of preceding values and the area under the CDF over those values.
    """
    value_counts_df = counts_df.groupBy("value").agg(F.sum("count").alias("count"))
    ranked_df = add_running_totals(
        value_counts_df, ["value"], {"rows": F.col("count"), "rank": F.lit(1)}
    )
    cdf_df = ranked_df.withColumn("share", F.col("rows") / (total_rows or 1))
    preceding_totals = F.struct(
        (F.col("rank") - 1).alias("values"),
        (F.col("area") - F.col("share")).alias("area"),
    )
    areas_df = add_running_totals(cdf_df, ["value"], {"area": F.col("share")})
    return stage(areas_df.select("value", "share", preceding_totals.alias("point")))


def _segment_cdf_distance() -> Column:
    """Sum the absolute differences between the class and global CDFs over one segment.

    A class's last segment has no ``end``. Its share is 1, so its running totals cover the entire
    global CDF and serve as the endpoint.
    """
    start, end, crossing = {}, {}, {}
    for field in ("values", "area"):
        start[field] = F.col("start")[field]
        end[field] = F.coalesce(F.col("end")[field], F.col(f"topped_{field}"))
        crossing[field] = _clamp(F.col(f"topped_{field}"), start[field], end[field])

    def compute_signed_area(
        left: dict[str, Column], right: dict[str, Column]
    ) -> Column:
        return (
            right["area"]
            - left["area"]
            - F.col("share") * (right["values"] - left["values"])
        )

    return compute_signed_area(crossing, end) - compute_signed_area(start, crossing)


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)
