"""Build a datasheet that shows recipients how each column was de-identified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.draws import Seed
from cloakroom.functions.names import quoted
from cloakroom.operators.numbering import add_row_id
from cloakroom.plans.release import apply_row_rules
from cloakroom.plans.spec import DeidSpec, Rule
from cloakroom.risk.profiles import profile_columns


def describe_rules(
    df: DataFrame, spec: DeidSpec, order_by: Sequence[str], seed: Seed
) -> DataFrame:
    """Return each column's ``rule_name`` with null and distinct counts before and after the rule.

    The counts describe the output of ``deidentify`` for the same arguments. Masking does not need
    to run, since every distinct value, including null, maps to a unique code.
    """
    spec.check(df.schema)
    before_df = _profile_counts(df, "before")
    if transformed_cols := [*spec.shifted, *spec.removed, *spec.bucketed]:
        input_df = (
            add_row_id(df, order_by, keep=transformed_cols) if spec.shifted else df
        )
        after_df = _profile_counts(
            apply_row_rules(input_df, spec, seed).select(
                *map(quoted, transformed_cols)
            ),
            "after",
        )
    else:
        after_df = _profile_counts(df, "after").limit(0)

    rules = [
        F.lit(text) for name in df.columns for text in (name, spec.rule_of(name).value)
    ]
    rule_name = F.create_map(*rules)[F.col("column_name")]
    is_masked = rule_name == Rule.MASK.value
    null_count = F.col("nulls_before")
    distinct_count = F.col("distinct_before")
    null_code_count = (is_masked & (null_count > 0)).cast("long")
    return before_df.join(after_df, "column_name", "left").select(
        "column_name",
        rule_name.alias("rule_name"),
        null_count,
        F.coalesce("nulls_after", F.when(is_masked, 0), null_count).alias(
            "nulls_after"
        ),
        distinct_count,
        F.coalesce("distinct_after", distinct_count + null_code_count).alias(
            "distinct_after"
        ),
    )


def _profile_counts(df: DataFrame, suffix: str) -> DataFrame:
    return profile_columns(df).select(
        "column_name",
        F.col("null_count").alias(f"nulls_{suffix}"),
        F.col("distinct_count").alias(f"distinct_{suffix}"),
    )
