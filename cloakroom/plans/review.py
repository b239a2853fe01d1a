"""Dry-run validation of submitted configs. Nothing is written and no input rows are read."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloakroom.errors import Fault
from cloakroom.operators.joins import union_all
from cloakroom.plans.config import RULE_LISTS, canonical_input_name, resolve_configs
from cloakroom.plans.spec import Rule, get_type_error
from cloakroom.sources.tables import canonical_name, literal_table

OK = "OK"


def review_values(configs_df: DataFrame, label_col: str) -> DataFrame:
    """Return each config's ``output_name``, ``mapping_name`` and first ``error_code``, or OK."""
    error_code = F.coalesce("fault.code", F.lit(OK)).alias("error_code")
    return resolve_configs(configs_df, label_col).select(
        label_col, "output_name", "mapping_name", error_code
    )


def review_columns(
    configs_df: DataFrame, label_col: str, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Report the rule each config would apply to each column, validated against ``schemas``.

    Returns one row per config, ``rule_name`` and ``column_name``, with the ``input_name``,
    ``column_position`` and validation result (``verdict``). Pass-through columns have the rule
    ``none``. A config whose input is not in ``schemas`` gets a single INPUT_NOT_FOUND row.
    """
    spark = configs_df.sparkSession
    schemas = {canonical_name(spark, name): schema for name, schema in schemas.items()}
    compatibility_df = _check_rule_compatibility(spark, schemas)
    resolved_df = resolve_configs(configs_df, label_col).withColumn(
        "input_name", canonical_input_name()
    )
    has_input = F.coalesce(F.col("input_name").isin(list(schemas)), F.lit(False))
    assignments = F.concat(
        *[_rule_assignments(rule, names_col) for rule, names_col in RULE_LISTS.items()]
    )

    assigned_df = (
        resolved_df.filter(has_input)
        .select(label_col, "input_name", F.inline(F.array_distinct(assignments)))
        .join(compatibility_df, ["input_name", "rule_name", "column_name"], "left")
        .fillna({"verdict": Fault.UNKNOWN_COLUMN.value})
    )
    passthrough_df = resolved_df.join(
        compatibility_df.filter(F.col("rule_name") == Rule.NONE.value), "input_name"
    ).filter(~F.array_contains(F.concat(*RULE_LISTS.values()), F.col("column_name")))
    missing_input_df = resolved_df.filter(~has_input).withColumns(
        {
            "rule_name": F.lit(Rule.NONE.value),
            "column_name": F.lit(""),
            "verdict": F.lit(Fault.INPUT_NOT_FOUND.value),
        }
    )
    return union_all([assigned_df, passthrough_df, missing_input_df]).select(
        label_col,
        "input_name",
        "rule_name",
        "column_name",
        "column_position",
        "verdict",
    )


def _rule_assignments(rule: Rule, names_col: str) -> Column:
    rule_name = F.lit(rule.value).alias("rule_name")
    return F.transform(
        names_col, lambda name: F.struct(rule_name, name.alias("column_name"))
    )


def _check_rule_compatibility(
    spark: SparkSession, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return the type check result for every combination of input column and rule."""
    rows = [
        (
            name,
            rule.value,
            field.name,
            position,
            str(get_type_error(rule, field.dataType) or OK),
        )
        for name, schema in schemas.items()
        for position, field in enumerate(schema, start=1)
        for rule in Rule
    ]
    return literal_table(
        spark,
        rows,
        "input_name string, rule_name string, column_name string, column_position int,"
        " verdict string",
    )
