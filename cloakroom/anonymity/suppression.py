"""Suppress values shared by too few people or rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.operators.joins import balanced_join, null_safe_join
from cloakroom.staging import RollingStage, stage


def blank_small_classes(
    df: DataFrame, quasi_identifiers: Sequence[str], person_col: str, k: int
) -> DataFrame:
    """Set quasi-identifiers to null in classes with fewer than ``k`` people, keeping every row.

    People are counted by distinct non-null id, so duplicate rows cannot lift a class over the
    threshold. The added ``suppressed`` column flags the affected rows.
    """
    classes_df = df.groupBy(*quasi_identifiers).agg(
        (F.count_distinct(person_col) < k).alias("suppressed")
    )
    suppressed_cols = {
        name: F.when(~F.col("suppressed"), F.col(name)) for name in quasi_identifiers
    }
    return balanced_join(df, stage(classes_df), quasi_identifiers).withColumns(
        suppressed_cols
    )


def count_people_with_subtotals(
    df: DataFrame, dimensions: Sequence[str], person_col: str, k: int
) -> DataFrame:
    """Count distinct ``people`` by the first ``level_no`` dimensions, suppressing counts below ``k``."""
    level_no = len(dimensions) - F.bit_count(F.grouping_id())
    is_small = F.col("people") < k
    return (
        df.rollup(*dimensions)
        .agg(level_no.alias("level_no"), F.count_distinct(person_col).alias("people"))
        .select(
            "level_no",
            *dimensions,
            F.when(~is_small, F.col("people")).alias("people"),
            is_small.alias("suppressed"),
        )
    )


def find_stable_classes(
    df: DataFrame, quasi_identifiers: Sequence[str], known: int, k: int
) -> DataFrame:
    """Find the largest subset of rows that is k-anonymous on any ``known`` quasi-identifiers.

    Dropping a row may expose others, so the check repeats until convergence. Classes are kept or
    dropped as a whole, so each is processed as one row and returned with ``row_count`` and ``kept``.
    A window thus holds one row per value of the other quasi-identifiers, regardless of class size.
    """
    classes_df = stage(
        df.groupBy(*quasi_identifiers).agg(F.count("*").alias("row_count"))
    )
    rolling_stage = RollingStage()
    remaining_df = classes_df
    previous_count = None
    current_count = classes_df.count()
    while current_count and current_count != previous_count:
        for columns in combinations(quasi_identifiers, known):
            group_size = F.sum("row_count").over(Window.partitionBy(*columns))
            remaining_df = remaining_df.withColumn("peers", group_size).filter(
                F.col("peers") >= k
            )
        remaining_df = rolling_stage.advance(remaining_df.drop("peers"))
        previous_count = current_count
        current_count = remaining_df.count()
    retained_df = remaining_df.select(*quasi_identifiers, F.lit(True).alias("kept"))
    return null_safe_join(classes_df, retained_df, quasi_identifiers).fillna(
        {"kept": False}
    )
