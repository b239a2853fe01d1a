"""Re-identify the people in a release and look up a person's released rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cloakroom.custody.codes import get_original_values
from cloakroom.functions.names import column, quoted
from cloakroom.functions.values import from_text
from cloakroom.operators.joins import (
    skew_aware_inner_join,
    balanced_join,
    null_safe_join,
    union_all,
)
from cloakroom.plans.release import Release
from cloakroom.staging import stage


def restore_originals(
    release: Release, schema: StructType, masked_cols: Sequence[str]
) -> DataFrame:
    """Restore the original values of ``masked_cols``, cast to their types in ``schema``.

    The mapping only records masking, so shifted, removed and bucketed columns stay as released.
    The join key is the row id, which avoids skew from frequent values.
    """
    column_name = F.col("column_name")
    text = F.col("original_value")
    pivot_exprs = [
        F.max(
            from_text(F.when(column_name == name, text), schema[name].dataType)
        ).alias(name)
        for name in masked_cols
    ]
    originals = release.mapping.groupBy(*map(quoted, release.row_key)).agg(*pivot_exprs)
    restored = null_safe_join(
        release.output.drop(*masked_cols), originals, release.row_key
    )
    return restored.select(*map(quoted, release.output.columns))


def reidentify(
    flagged: DataFrame, code_col: str, mapping: DataFrame, field: StructField
) -> DataFrame:
    """Join the original ``field`` onto ``flagged`` (one row per code), dropping the code for null."""
    originals = get_original_values(mapping, field).toDF(code_col, field.name)
    return flagged.join(originals, code_col)


def find_released_rows(
    release: Release, requests: DataFrame, person_col: str, detail_col: str
) -> DataFrame:
    """Summarize the released rows for each request, matched on the original id in ``person_col``.

    Returns one row per request and value of the output's ``detail_col``, with the ``person_code``
    and the ``released_rows`` count. An unmatched request gets one row of nulls with a count of 0.
    """
    codes = get_original_values(release.mapping, requests.schema[person_col]).toDF(
        "person_code", person_col
    )
    coded_requests = stage(balanced_join(requests, codes, [person_col]))
    matched = coded_requests.filter(F.col("person_code").isNotNull())
    released = release.output.select(
        column(person_col).alias("person_code"), column(detail_col)
    )
    requested_codes = matched.select("person_code").distinct()
    counts = (
        balanced_join(released, requested_codes, ["person_code"], "left_semi")
        .groupBy("person_code", column(detail_col))
        .agg(F.count("*").alias("released_rows"))
    )
    matched_counts = skew_aware_inner_join(stage(counts), matched, ["person_code"])
    unmatched = coded_requests.filter(F.col("person_code").isNull())
    return union_all([matched_counts, unmatched]).fillna({"released_rows": 0})
