"""Redact identifiers in free text so that the whole column does not have to be dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import make_unique_name
from cloakroom.operators.joins import balanced_join
from cloakroom.risk.leaks import (
    TOKEN_SEPARATOR_PATTERN,
    TOKEN_PATTERN,
    find_identifiers_in_text,
)
from cloakroom.staging import stage


def redact_identifiers(
    df: DataFrame, text_col: str, masked_cols: Sequence[str]
) -> DataFrame:
    """Replace each token reported by ``find_identifiers_in_text`` with ``[<column name>]``.

    A token that matches original values in several columns is labelled with the first of them in
    ``masked_cols``. All other text is unchanged, so names and misspelt ids are not redacted. Texts
    are keyed by SHA-256, so the table needs no primary key and duplicate texts are searched once.
    """
    digest_col, labels_col = (
        make_unique_name(base_name, df.columns) for base_name in ("digest", "labels")
    )
    hashed_df = df.withColumn(digest_col, F.sha2(text_col, 256))
    first_column = F.min_by(
        "column_name", F.array_position(F.lit([*masked_cols]), F.col("column_name"))
    )
    # Each map holds only the tokens of one text, so its size is bounded by that text's length.
    labels_df = (
        find_identifiers_in_text(hashed_df, digest_col, text_col, masked_cols)
        .groupBy(digest_col, "token")
        .agg(F.format_string("[%s]", first_column).alias("label"))
        .groupBy(digest_col)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("token", "label"))).alias(
                labels_col
            )
        )
    )

    def redact_segment(segment: Column) -> Column:
        label = F.when(
            segment.rlike(rf"\A{TOKEN_PATTERN}"),
            F.try_element_at(labels_col, F.upper(segment)),
        )
        return F.coalesce(label, segment)

    segments = F.regexp_extract_all(
        text_col, F.lit(f"{TOKEN_PATTERN}|{TOKEN_SEPARATOR_PATTERN}"), 0
    )
    redacted = F.when(
        F.col(labels_col).isNotNull(),
        F.array_join(F.transform(segments, redact_segment), ""),
    )
    labelled_df = balanced_join(hashed_df, stage(labels_df), [digest_col])
    return labelled_df.withColumn(text_col, F.coalesce(redacted, text_col)).drop(
        digest_col, labels_col
    )
