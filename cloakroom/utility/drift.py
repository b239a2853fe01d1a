"""Measure how common analyses drift between the raw and the released values."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.functions.numbers import bucket, is_finite
from cloakroom.operators.joins import (
    balanced_join,
    rebalance_if_skewed,
    hot_keys,
    null_safe_join,
)
from cloakroom.operators.nearby import summarize_nearby
from cloakroom.operators.numbering import add_running_totals
from cloakroom.staging import stage


def compute_summary_drift(
    df: DataFrame, group: str, amount_col: str, width: int
) -> DataFrame:
    """Compare the mean and exact lower median of each group's finite amounts, raw and bucketed.

    ``zeroed_rows`` counts the nonzero amounts that are bucketed to zero. Bucketing preserves order,
    so the released median follows from the bucket counts and the raw median lies in the same
    bucket. Only the values in that bucket are sorted.
    """
    value = F.col("value")
    released = F.col("released")
    bucket_rows = F.col("rows")
    amounts_df = (
        df.filter(is_finite(F.col(amount_col)))
        .select(group, F.col(amount_col).cast("double").alias("value"))
        .withColumn("released", bucket(value, width))
    )
    group_window = Window.partitionBy(group)
    row_count = F.sum(bucket_rows).over(group_window)
    rows_below = F.sum(bucket_rows).over(group_window.orderBy(released)) - bucket_rows
    summary_df = stage(
        amounts_df.groupBy(group, released)
        .agg(
            F.count("*").alias("rows"),
            F.sum(value).alias("total"),
            F.count_if((value != 0) & (released == 0)).alias("zeroed"),
        )
        .select(
            group,
            released,
            bucket_rows,
            row_count.alias("row_count"),
            (F.sum("total").over(group_window) / row_count).alias("raw_mean"),
            (F.sum(released * bucket_rows).over(group_window) / row_count).alias(
                "released_mean"
            ),
            F.sum("zeroed").over(group_window).alias("zeroed_rows"),
            (F.ceil(row_count / 2) - rows_below).alias("place"),
        )
        .filter(F.col("place").between(1, bucket_rows))
    )
    medians_df = _get_values_at_ranks(amounts_df, summary_df, [group, "released"])
    return null_safe_join(summary_df, medians_df, [group, "released"]).select(
        group,
        "row_count",
        "raw_mean",
        "released_mean",
        value.alias("raw_median"),
        released.alias("released_median"),
        "zeroed_rows",
    )


def compute_census_drift(
    stays_df: DataFrame, group: str, start: str, end: str, offset: str
) -> DataFrame:
    """Count the stays that cover each ``census_date``, before and after shifting by ``offset``.

    A stay covers ``start`` (inclusive) to ``end`` (exclusive). It is counted as one admission and
    one discharge regardless of its length, so each window partition has at most one row per day.
    """

    def build_delta(day: Column, raw_delta: int, released_delta: int) -> Column:
        delta_cols = F.lit(raw_delta).alias("raw"), F.lit(released_delta).alias(
            "released"
        )
        return F.struct(F.unix_date(day).alias("day"), *delta_cols)

    deltas = F.array(
        build_delta(F.col(start), 1, 0),
        build_delta(F.col(end), -1, 0),
        build_delta(F.date_add(start, F.col(offset)), 0, 1),
        build_delta(F.date_add(end, F.col(offset)), 0, -1),
    )
    day_window = Window.partitionBy(group).orderBy("day")
    return (
        stays_df.filter(F.col(end) > F.col(start))
        .select(group, F.inline(deltas))
        .groupBy(group, "day")
        .agg(F.sum("raw").alias("raw"), F.sum("released").alias("released"))
        .withColumns(
            {
                "raw_count": F.sum("raw").over(day_window),
                "released_count": F.sum("released").over(day_window),
                "last_day": F.lead("day").over(day_window) - 1,
            }
        )
        .filter(F.greatest("raw_count", "released_count") > 0)
        .withColumn("census_date", F.explode(F.sequence("day", "last_day")))
        .select(
            group,
            F.date_from_unix_date("census_date").alias("census_date"),
            "raw_count",
            "released_count",
        )
    )


def compute_readmission_drift(
    stays_df: DataFrame,
    *,
    group: str,
    person: str,
    stay: str,
    start: str,
    end: str,
    offset: str,
    within_days: int,
) -> DataFrame:
    """Count the rows in each group that are followed by a readmission of the same person.

    A readmission is another stay starting 1 to ``within_days`` days after ``end``. Counts are given
    for the raw dates, for the dates shifted by each row's ``offset``, and for rows readmitted under
    both. Rows with a null id or date are excluded.
    """
    valid_df = stage(
        stays_df.dropna(subset=[person, stay, start, end]).select(
            group,
            person,
            stay,
            F.col(start).alias("raw_start"),
            F.col(end).alias("raw_end"),
            F.date_add(start, F.col(offset)).alias("released_start"),
            F.date_add(end, F.col(offset)).alias("released_end"),
        )
    )
    flagged_df = rebalance_if_skewed(valid_df)
    for variant in ("raw", "released"):
        next_stays_df = summarize_nearby(
            valid_df,
            valid_df,
            [person],
            probe_date=f"{variant}_end",
            event_date=f"{variant}_start",
            days=(1, within_days),
            value=stay,
            into="next",
        )
        # A different stay follows unless both the min and max stay ids equal the current id.
        is_readmitted = (F.col("next.least") != F.col(stay)) | (
            F.col("next.greatest") != F.col(stay)
        )
        join_keys = [person, f"{variant}_end"]
        joined_df = balanced_join(
            flagged_df,
            next_stays_df,
            join_keys,
            find_hot=partial(hot_keys, valid_df, join_keys),
        )
        flagged_df = joined_df.withColumn(variant, is_readmitted).drop("next")
    return flagged_df.groupBy(group).agg(
        F.count("*").alias("row_count"),
        F.count_if("raw").alias("raw_readmitted"),
        F.count_if("released").alias("released_readmitted"),
        F.count_if(F.col("raw") & F.col("released")).alias("both_readmitted"),
    )


def _get_values_at_ranks(
    amounts_df: DataFrame, ranks_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the ``value`` at ascending rank ``place`` for each group in ``ranks_df``."""
    matched_df = balanced_join(
        amounts_df, ranks_df.select(*group_cols, "place"), group_cols, "inner"
    )
    counts_df = matched_df.groupBy(*group_cols, "place", "value").count()
    ranked_df = add_running_totals(
        counts_df, ["value"], {"rows_up_to": F.col("count")}, within=group_cols
    )
    last_rank = F.col("rows_up_to")
    contains_rank = F.col("place").between(last_rank - F.col("count") + 1, last_rank)
    return ranked_df.filter(contains_rank).select(*group_cols, "value")
