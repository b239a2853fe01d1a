"""Detect columns that contain values copied from an identifier column."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from cloakroom.functions.names import column
from cloakroom.operators.joins import union_all


def find_copies(
    tables: Mapping[str, DataFrame], identifiers: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compare each ``(table, column)`` identifier with all other string and integer columns.

    Values are compared as trimmed strings, ignoring ASCII case. Nulls and empty strings are
    skipped. Returns one row per overlapping pair, with the column's ``distinct_values``, the
    ``shared_values`` among them, the ``exposed_rows`` that contain a shared value, and
    ``containment``, the fraction of distinct values that are shared.

    Each table is scanned once, with no joins. Values are pre-aggregated per column, so even the
    most frequent value contributes only one row per column to its window partition.
    """
    candidate_columns = [
        (table, field.name)
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, StringType | IntegralType)
    ]
    unpivoted_df = union_all(
        _unpivot_columns(df, column_ids)
        for table, df in tables.items()
        if (
            column_ids := {
                name: i
                for i, (source, name) in enumerate(candidate_columns)
                if source == table
            }
        )
    )
    column_no = F.col("column_no")
    identifier_no = F.col("identifier_no")
    is_identifier = column_no.isin(
        [candidate_columns.index(name) for name in identifiers]
    )
    matches = F.collect_list(F.when(is_identifier, column_no)).over(
        Window.partitionBy("value")
    )
    # Each column is also paired with itself, which gives its distinct count.
    distinct_count = F.max(F.when(identifier_no == column_no, F.col("shared_values")))
    table_names, column_names = (
        F.lit(list(names)) for names in zip(*candidate_columns, strict=True)
    )
    qualified_names = F.lit([".".join(name) for name in candidate_columns])
    return (
        unpivoted_df.filter(F.col("value") != "")
        .groupBy("value", "column_no")
        .count()
        .withColumn("holders", F.array_union(matches, F.array(column_no)))
        .withColumn("identifier_no", F.explode("holders"))
        .groupBy(column_no, identifier_no)
        .agg(F.count("*").alias("shared_values"), F.sum("count").alias("exposed_rows"))
        .withColumn(
            "distinct_values", distinct_count.over(Window.partitionBy(column_no))
        )
        .filter(identifier_no != column_no)
        .select(
            F.get(qualified_names, identifier_no).alias("identifier_name"),
            F.get(table_names, column_no).alias("table_name"),
            F.get(column_names, column_no).alias("column_name"),
            "distinct_values",
            "shared_values",
            "exposed_rows",
            (F.col("shared_values") / F.col("distinct_values")).alias("containment"),
        )
    )


def _unpivot_columns(df: DataFrame, column_ids: Mapping[str, int]) -> DataFrame:
    cells = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            _normalize_for_comparison(df.schema[name]).alias("value"),
        )
        for name, column_no in column_ids.items()
    ]
    return df.select(F.inline(F.array(*cells)))


def _normalize_for_comparison(field: StructField) -> Column:
    text = column(field.name).cast(StringType())
    if isinstance(field.dataType, IntegralType):
        return text
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
