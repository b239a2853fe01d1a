"""Suppress cells in a two-way crosstab so that small counts cannot be derived from its totals.

Empty cells are omitted, so every suppressed cell is known to be at least 1. A count is protected if
another table has the same published values but a different count in that cell. Suppressing two
cells per row and column does not guarantee this: they may all be 1, or may not form a cycle.

Cycles are therefore constructed explicitly, in two steps.

1. Every row with a small count gets a suppressed cell large enough to transfer one unit to it. The
   transfer preserves the row total but changes two column totals.
2. One column is chosen as the *hub*. Every other column with suppressed cells gets two *relays*:
   rows where both that column and the hub are suppressed and can transfer a unit in either
   direction. At least one relay is not the row used in step 1, so both column totals can be
   restored through the hub.

Already suppressed cells are used first, then the smallest cells, and totals last. This suppresses
at most one extra cell per row and six per column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.staging import stage

# Suppressing a total loses more information than all the inner cells a relay could require.
_TOTAL_SUPPRESSION_COST = 10


def build_suppressed_crosstab(
    df: DataFrame, rows: str, columns: str, k: int
) -> DataFrame:
    """Count ``df`` by two columns, including all totals, and suppress counts below ``k``.

    ``columns`` should be the lower-cardinality column. The result has both columns, an
    ``all_<name>`` flag marking the totals over each, ``count`` (null if suppressed) and
    ``suppressed``. It does not distinguish primary from secondary suppressions.
    """
    cells_df = stage(_apply_secondary_suppression(_count_cells(df, rows, columns, k)))
    relays_df = _find_relay_cells(cells_df).withColumn("is_relay", F.lit(True))
    is_suppressed = F.col("hidden") | F.col("is_relay").isNotNull()
    return cells_df.join(relays_df, ["row", "column"], "left").select(
        F.col("column.value").alias(columns),
        F.col("row.value").alias(rows),
        F.col("column.is_total").alias(f"all_{columns}"),
        F.col("row.is_total").alias(f"all_{rows}"),
        F.when(~is_suppressed, F.col("count")).alias("count"),
        is_suppressed.alias("suppressed"),
    )


def _count_cells(df: DataFrame, rows: str, columns: str, k: int) -> DataFrame:
    def build_dimension_key(name: str) -> Column:
        return F.struct(
            (F.grouping(name) == 1).alias("is_total"), F.col(name).alias("value")
        )

    return (
        df.groupBy(rows, columns)
        .count()
        .cube(rows, columns)
        .agg(
            build_dimension_key(rows).alias("row"),
            build_dimension_key(columns).alias("column"),
            F.sum("count").alias("count"),
        )
        .select("row", "column", "count", (F.col("count") < k).alias("is_small"))
    )


def _apply_secondary_suppression(cells_df: DataFrame) -> DataFrame:
    """Mark small cells as ``hidden``, plus one more if a row has just one or they all equal 1."""
    row_window = Window.partitionBy("row")
    small_count = F.when(F.col("is_small"), F.col("count"))
    needs_secondary = (F.count(small_count).over(row_window) == 1) | (
        F.max(small_count).over(row_window) == 1
    )
    cost = F.struct(F.col("column.is_total"), "count", "column")
    is_cheapest = cost == F.min(F.when(~F.col("is_small"), cost)).over(row_window)
    is_secondary = F.coalesce(
        needs_secondary & is_cheapest & ~F.col("row.is_total"), F.lit(False)
    )
    return cells_df.withColumn("hidden", F.col("is_small") | is_secondary)


def _find_relay_cells(cells_df: DataFrame) -> DataFrame:
    """Return the ``row`` and ``column`` of both cells of every relay."""
    donor_count = F.count_if(F.col("count") > 1).alias("spare")
    affected_columns_df = cells_df.filter("hidden").groupBy("column").agg(donor_count)
    hub_priority = F.struct(~F.col("column.is_total"), "spare", "column")
    hub_df = affected_columns_df.agg(F.max_by("column", hub_priority).alias("column"))

    is_total = F.col("row.is_total") | F.col("column.is_total")
    cost = (
        F.when(F.col("hidden"), 0).when(is_total, _TOTAL_SUPPRESSION_COST).otherwise(1)
    )
    costs_df = cells_df.select(
        "row",
        "column",
        F.struct("column", "count", "is_small", cost.alias("cost")).alias("own"),
    )
    hub_cells_df = costs_df.join(hub_df, "column").select(
        "row", F.col("own").alias("hub")
    )

    # Totals change with the cells they sum, so the totals row is always a valid relay. It is
    # required when a column total is itself small, since that is what allows the total to vary.
    is_totals_row = F.col("row.is_total")
    can_relay = is_totals_row | (F.least("own.count", "hub.count") > 1)
    must_relay = is_totals_row & (F.col("own.is_small") | F.col("hub.is_small"))
    cost_window = Window.partitionBy("column").orderBy(
        F.col("own.cost") + F.col("hub.cost"),
        F.col("own.count") + F.col("hub.count"),
        "row",
    )
    return (
        costs_df.join(affected_columns_df, "column", "left_semi")
        .join(hub_cells_df, "row")
        .filter((F.col("column") != F.col("hub.column")) & can_relay)
        .withColumn("choice", F.row_number().over(cost_window))
        .filter((F.col("choice") <= 2) | must_relay)
        .select("row", F.explode(F.array("own.column", "hub.column")).alias("column"))
        .distinct()
    )
