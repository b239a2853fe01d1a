"""Widen buckets until rows fall into equivalence classes of at least ``k`` rows.

The table is scanned once and pre-aggregated into counts per half step of the initial widths. All
wider bucketings are then evaluated on those counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.functions.numbers import bucket, truncate_to_half_step
from cloakroom.operators.joins import balanced_join
from cloakroom.sources.tables import literal_table
from cloakroom.staging import stage, staging_scope

Widths = Mapping[str, int]


def count_by_half_step(
    df: DataFrame, fixed: Sequence[str], widths: Widths
) -> DataFrame:
    """Count ``rows`` grouped by the ``fixed`` columns and the half step of each bucketed column."""
    step_cols = [
        truncate_to_half_step(F.col(name), width).alias(name)
        for name, width in widths.items()
    ]
    return df.groupBy(*fixed, *step_cols).agg(F.count("*").alias("rows"))


def compute_class_sizes(
    counts_df: DataFrame, fixed: Sequence[str], candidates: Sequence[Widths]
) -> DataFrame:
    """Return the size (``rows``) of every equivalence class per zero-based ``candidate`` index."""
    names = list(candidates[0])
    candidate_array = F.array(
        *[
            F.struct(*[F.lit(float(w[name])).alias(name) for name in names])
            for w in candidates
        ]
    )
    buckets = [bucket(F.col(name), F.col("widths")[name]).alias(name) for name in names]
    return (
        counts_df.select(
            "*", F.posexplode(candidate_array).alias("candidate", "widths")
        )
        .groupBy("candidate", *fixed, *buckets)
        .agg(F.sum("rows").alias("rows"))
    )


def search_widths(
    df: DataFrame,
    fixed: Sequence[str],
    initial_widths: Widths,
    k: int,
    percent: int,
    max_steps: int,
) -> DataFrame:
    """Double one width at a time until at most ``percent`` of the rows are in classes below ``k``.

    Each step doubles the width that leaves the fewest such rows, breaking ties by column order. The
    result has one row per ``step_no``: each column's width, ``exposed_rows`` and ``goal_met``.
    """
    history = []
    with staging_scope():
        counts_df = stage(count_by_half_step(df, fixed, initial_widths))
        total_rows = counts_df.agg(F.sum("rows")).first()[0] or 0
        candidates = [dict(initial_widths)]
        for step_no in range(max_steps + 1):
            small_classes_df = compute_class_sizes(counts_df, fixed, candidates).filter(
                F.col("rows") < k
            )
            exposed_counts = dict(
                small_classes_df.groupBy("candidate").sum("rows").collect()
            )
            exposed_rows, best_index = min(
                (exposed_counts.get(i, 0), i) for i in range(len(candidates))
            )
            widths, goal_met = (
                candidates[best_index],
                100 * exposed_rows <= percent * total_rows,
            )
            history.append((step_no, *widths.values(), exposed_rows, goal_met))
            if goal_met:
                break
            candidates = [{**widths, name: 2 * width} for name, width in widths.items()]
    width_fields = "".join(f"{name} long, " for name in initial_widths)
    schema = f"step_no int, {width_fields}exposed_rows long, goal_met boolean"
    return literal_table(df.sparkSession, history, schema)


def generalize_per_row(
    df: DataFrame, fixed: Sequence[str], initial_widths: Widths, k: int, levels: int
) -> DataFrame:
    """Assign each row the narrowest bucket with at least ``k`` rows at the same ``level_no``.

    Widths double at each level, and rows assigned to a level do not count towards later levels.
    Rows that are never assigned get null for their level and bucketed columns.
    """
    counts_df = count_by_half_step(df, fixed, initial_widths).withColumn(
        "level_no", F.lit(None).cast("int")
    )
    unassigned_rows = F.when(F.col("level_no").isNull(), F.col("rows"))
    for level in range(levels):
        # A bucket spans 2 ** (level + 1) half steps per column, which bounds the window size.
        buckets = [
            bucket(F.col(name), width << level)
            for name, width in initial_widths.items()
        ]
        class_size = F.sum(unassigned_rows).over(Window.partitionBy(*fixed, *buckets))
        counts_df = counts_df.withColumn(
            "level_no", F.coalesce("level_no", F.when(class_size >= k, level))
        )

    step_names = {name: f"_{name}_step" for name in initial_widths}
    keyed_df = df.withColumns(
        {
            step_names[name]: truncate_to_half_step(F.col(name), initial_widths[name])
            for name in initial_widths
        }
    )
    levels_df = stage(counts_df.drop("rows").withColumnsRenamed(step_names))
    factor = F.pow(F.lit(2.0), F.col("level_no"))
    return (
        balanced_join(keyed_df, levels_df, [*fixed, *step_names.values()])
        .withColumns(
            {
                name: bucket(F.col(name), factor * width)
                for name, width in initial_widths.items()
            }
        )
        .drop(*step_names.values())
    )
