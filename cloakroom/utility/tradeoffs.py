"""Compare candidate parameters for the bucket and shift rules before choosing one."""

import math
from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.anonymity.widths import compute_class_sizes, count_by_half_step
from cloakroom.functions.numbers import bucket, is_finite
from cloakroom.operators.rules import OFFSET_DAYS
from cloakroom.staging import stage


def compare_bucket_widths(
    df: DataFrame, fixed_cols: Sequence[str], width_options: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Compute the unique row count and bucketing error for every combination of widths.

    The result has ``<column>_width`` for each bucketed column, ``class_count``, ``unique_rows``
    and ``<column>_error``, the mean absolute error between finite values and their buckets.
    """
    candidates = [
        dict(zip(width_options, widths, strict=True))
        for widths in product(*width_options.values())
    ]
    step_counts_df = count_by_half_step(
        df, fixed_cols, {name: math.gcd(*w) for name, w in width_options.items()}
    )
    class_stats_df = (
        compute_class_sizes(step_counts_df, fixed_cols, candidates)
        .groupBy("candidate")
        .agg(
            F.count("*").alias("class_count"),
            F.count_if(F.col("rows") == 1).alias("unique_rows"),
        )
    )

    errors = {}
    for name, widths in width_options.items():
        value = F.when(is_finite(F.col(name)), F.col(name))
        errors[name] = {
            width: F.avg(F.abs(bucket(value, width) - value)) for width in widths
        }
    candidate_structs = [
        F.struct(
            *[F.lit(width).alias(f"{name}_width") for name, width in widths.items()],
            *[
                errors[name][width].alias(f"{name}_error")
                for name, width in widths.items()
            ],
            F.lit(candidate_id).alias("candidate"),
        )
        for candidate_id, widths in enumerate(candidates)
    ]
    return (
        df.agg(F.array(*candidate_structs).alias("candidates"))
        .select(F.inline("candidates"))
        .join(class_stats_df, "candidate", "left")
        .fillna({"class_count": 0, "unique_rows": 0})
        .select(
            *[f"{name}_width" for name in width_options],
            "class_count",
            "unique_rows",
            *[f"{name}_error" for name in width_options],
        )
    )


def compare_shift_ranges(
    df: DataFrame, person_col: str, date_col: str, max_shifts: Sequence[int]
) -> DataFrame:
    """Compute how often independent per-row shifts would reverse a person's consecutive dates.

    The result has one row per ``range_days`` r, for the range [-r, r]. ``expected_reversed`` is
    exact, not sampled. Dates are deduplicated first, so a person has at most one row per day.
    """
    date_window = Window.partitionBy(person_col).orderBy(date_col)
    gaps_df = (
        df.select(person_col, date_col)
        .dropna()
        .distinct()
        .select(F.datediff(date_col, F.lag(date_col).over(date_window)).alias("gap"))
    )
    gap = F.col("gap")
    range_structs = [
        F.struct(
            F.lit(max_shift).alias("range_days"),
            F.count(gap).alias("pair_count"),
            F.count_if(gap < 2 * max_shift).alias("pairs_at_risk"),
            F.sum(F.get(F.lit(compute_reversal_probabilities(max_shift)), gap)).alias(
                "expected_reversed"
            ),
        )
        for max_shift in max_shifts
    ]
    range_stats_df = gaps_df.agg(F.array(*range_structs).alias("ranges")).select(
        F.inline("ranges")
    )
    return range_stats_df.fillna({"expected_reversed": 0.0})


def compute_offset_histogram(offsets_df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Return ``expected_rows`` and the actual ``row_count`` for every offset in [lo, hi]."""
    offset = F.col(OFFSET_DAYS)
    inverse_probability = (
        F.when(offset.isin(lo, hi), 2).otherwise(1) * (hi - lo) if lo < hi else F.lit(1)
    )
    counts_df = stage(offsets_df.groupBy(offset).count())
    total_rows = counts_df.agg(F.sum("count")).first()[0] or 0
    all_offsets_df = offsets_df.sparkSession.range(lo, hi + 1).select(
        F.col("id").cast("int")
    )
    return (
        all_offsets_df.toDF(OFFSET_DAYS)
        .join(counts_df, OFFSET_DAYS, "left")
        .select(
            offset,
            (total_rows / inverse_probability).alias("expected_rows"),
            F.coalesce("count", F.lit(0)).alias("row_count"),
        )
    )


def compute_reversal_probabilities(max_shift: int) -> list[float]:
    """Return P(first offset - second offset > gap), indexed by the gap in days starting at 0."""
    weights = np.array([1, *[2] * (2 * max_shift - 1), 1])
    positive_differences = np.convolve(weights, weights)[2 * max_shift + 1 :]
    return (np.cumsum(positive_differences[::-1])[::-1] / weights.sum() ** 2).tolist()
