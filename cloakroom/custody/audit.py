"""Check that a stored output table and its mapping table are consistent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import column
from cloakroom.operators.joins import union_all
from cloakroom.plans.release import Release


def audit_release(release: Release, masked_cols: Sequence[str]) -> DataFrame:
    """Return ``row_id``, ``column_name`` and ``finding`` for each inconsistency, if any.

    A cell is ``missing`` if it has no mapping row and an ``orphan`` if it has no output row. It is
    ``repeated`` if it has several mapping rows, and ``code_differs`` if one of them does not match
    the output. The tables are unioned and aggregated once, so heavily duplicated row ids are cheap.
    """
    row_key = [column(name) for name in release.row_key]
    output_cells = [
        F.struct(F.lit(name).alias("column_name"), column(name).alias("released"))
        for name in masked_cols
    ]
    output_cells_df = release.output.select(
        *row_key, F.inline(F.array(*output_cells)), F.lit(True).alias("in_output")
    )
    # Codes start at 1, so 0 is a safe sentinel for any string that is not a canonical integer.
    code_text = F.col("de_id_value")
    parsed_code = code_text.try_cast("long")
    mapped_code = F.when(
        parsed_code.cast("string") == code_text, parsed_code
    ).otherwise(0)
    mapping_cells_df = release.mapping.select(
        *row_key, "column_name", mapped_code.alias("mapped")
    )

    cells_df = (
        union_all([output_cells_df, mapping_cells_df])
        .groupBy(*row_key, "column_name")
        .agg(
            (F.count("in_output") > 0).alias("in_output"),
            F.max("released").alias("released"),
            F.count("mapped").alias("entries"),
            F.min("mapped").alias("lowest"),
            F.max("mapped").alias("highest"),
        )
    )
    in_output = F.col("in_output")
    entry_count = F.col("entries")
    released_code = F.col("released")
    codes_match = released_code.eqNullSafe(F.col("lowest")) & released_code.eqNullSafe(
        F.col("highest")
    )
    findings = F.array(
        F.when(entry_count == 0, "missing"),
        F.when(~in_output, "orphan"),
        F.when(entry_count > 1, "repeated"),
        F.when(in_output & (entry_count > 0) & ~codes_match, "code_differs"),
    )
    findings_df = cells_df.select(
        *row_key, "column_name", F.explode(findings).alias("finding")
    )
    return findings_df.filter(F.col("finding").isNotNull())
