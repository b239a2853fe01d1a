"""Code lookup tables derived from mapping tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cloakroom.functions.names import ROW_ID
from cloakroom.functions.values import from_text
from cloakroom.operators.joins import union_all
from cloakroom.operators.masking import CELL_COLUMNS


def get_code_entries(mapping_df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``code`` and ``original_value`` for every cell of a mapping."""
    if partition_cols := set(mapping_df.columns) - {ROW_ID, *CELL_COLUMNS}:
        raise ValueError(
            f"codes differ by {sorted(partition_cols)}: pick one release and drop these"
        )
    code = F.col("de_id_value").cast("long").alias("code")
    return mapping_df.select("column_name", code, "original_value")


def compact_mapping(mapping_df: DataFrame) -> DataFrame:
    """Aggregate a mapping from one row per cell to one row per code, with its ``cell_count``."""
    entries_df = get_code_entries(mapping_df)
    return entries_df.groupBy(entries_df.columns).agg(F.count("*").alias("cell_count"))


def get_original_values(mapping_df: DataFrame, field: StructField) -> DataFrame:
    """Return each ``code`` of a masked column with its typed ``original``, excluding null originals."""
    return (
        get_code_entries(mapping_df)
        .filter(
            (F.col("column_name") == field.name) & F.col("original_value").isNotNull()
        )
        .select(
            "code", from_text(F.col("original_value"), field.dataType).alias("original")
        )
        .distinct()
    )


def align_codes(mappings: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot the mappings of several releases to show each original value's code in each release.

    The result has one row per ``column_name`` and ``original_value``, including null, and one code
    column per key of ``mappings``. Uses one aggregation and no joins for any number of releases.
    """
    entries_df = union_all(
        get_code_entries(mapping_df).withColumnRenamed("code", name)
        for name, mapping_df in mappings.items()
    )
    code_cols = [F.max(name).alias(name) for name in mappings]
    return entries_df.groupBy("column_name", "original_value").agg(*code_cols)


def build_crosswalk(old_mapping_df: DataFrame, new_mapping_df: DataFrame) -> DataFrame:
    """Map one release's codes to those of the next without exposing original values."""
    old_code = F.col("old_code")
    new_code = F.col("new_code")
    status = (
        F.when(old_code.isNull(), "added")
        .when(new_code.isNull(), "dropped")
        .when(old_code == new_code, "same")
        .otherwise("renumbered")
    )
    aligned_df = align_codes({"old_code": old_mapping_df, "new_code": new_mapping_df})
    return aligned_df.select("column_name", old_code, new_code, status.alias("status"))


def build_bridge_table(
    mappings: Mapping[str, DataFrame], column_name: str
) -> DataFrame:
    """Return the codes needed to join separately masked tables, without exposing original values.

    The result has one row per non-null value that occurs in at least two releases.
    """
    release_count = sum(F.col(name).isNotNull().cast("int") for name in mappings)
    is_candidate = (F.col("column_name") == column_name) & F.col(
        "original_value"
    ).isNotNull()
    return (
        align_codes(mappings)
        .filter(is_candidate & (release_count >= 2))
        .select(*mappings)
    )
