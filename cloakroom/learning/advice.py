"""Suggest rules for a new table based on how existing configs treat similar columns.

Suggestions are a draft and need manual review. They rely only on column names, types and
statistics, so an identifier that resembles none of the training examples can be missed.
"""

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cloakroom.functions.dates import TEMPORAL_TYPES
from cloakroom.functions.names import quoted
from cloakroom.learning.classifier import Classifier
from cloakroom.operators.joins import null_safe_join, union_all
from cloakroom.plans.config import canonical_input_name, resolve_configs
from cloakroom.plans.review import OK, review_columns
from cloakroom.plans.spec import UNRANKED_TYPES, DeidSpec, Rule, get_type_error
from cloakroom.sources.tables import canonical_name, sql_string_literal
from cloakroom.staging import stage

_COLUMN_KEY = ["input_name", "column_name"]
_FEATURES = ["family", "form", "shape", "last_word"]
_TYPE_FAMILIES = {
    "temporal": TEMPORAL_TYPES,
    "integer": IntegralType,
    "fraction": FractionalType,
    "text": (StringType, BinaryType),
    "nested": UNRANKED_TYPES,
}

# Minimum ratio of distinct values to non-null rows for a column to count as high-cardinality.
_HIGH_CARDINALITY_RATIO = 0.1

# Integers at or above this threshold are more often identifiers than measurements.
_LARGE_NUMBER_THRESHOLD = 1000

# Defaults used when no existing config provides an example: the bucket width as a fraction of the
# column's spread, and the shift range in days.
_DEFAULT_WIDTH_RATIO = 0.2
_DEFAULT_SHIFT_RANGE = (-30, 30)


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a profile for each ``input_name`` and ``column_name``, scanning each table once.

    A profile includes the type ``family``, the ``last_word`` of the column name, a ``form`` that
    distinguishes codes, counts and words, and a ``shape`` that combines form with cardinality.
    ``spread`` is the interdecile range (90th minus 10th percentile).
    """
    family = F.col("family")
    non_null_count = F.col("filled")
    p10 = F.get("deciles", 0)
    p90 = F.get("deciles", 1)
    is_code = (family == "integer") & (p90 >= _LARGE_NUMBER_THRESHOLD) | (
        2 * F.col("with_digits") > non_null_count
    )
    form = (
        F.when(is_code, "code")
        .when(family == "integer", "count")
        .when(F.col("with_digits").isNotNull(), "words")
        .otherwise(family)
    )
    cardinality = F.when(
        F.col("different") >= _HIGH_CARDINALITY_RATIO * non_null_count, "varied"
    ).otherwise("repetitive")
    profiles = union_all(_profile_table(name, df) for name, df in tables.items())
    derived_cols = {
        "form": form,
        "shape": F.concat_ws(" ", cardinality, form),
        "spread": p90 - p10,
    }
    return stage(profiles.withColumns(derived_cols))


def filter_valid_configs(
    configs: DataFrame, label: str, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return the configs that pass validation, so invalid drafts are not used for training."""
    value_errors = resolve_configs(configs, label).filter(F.col("fault").isNotNull())
    column_errors = review_columns(configs, label, schemas).filter(
        F.col("verdict") != OK
    )
    invalid_labels = value_errors.select(label).union(column_errors.select(label))
    return stage(configs.join(invalid_labels, label, "left_anti"))


def suggest_rules(
    configs: DataFrame,
    label: str,
    schemas: Mapping[str, StructType],
    profiles: DataFrame,
    new_table: str,
) -> DataFrame:
    """Suggest a rule for each column of ``new_table``, training on the configs for ``schemas``.

    ``profiles`` is the output of ``describe_columns`` for all of these tables. The result has
    ``column_position``, ``column_name``, ``rule_name``, its ``confidence`` among the rules allowed
    for the column's type, and the rule's parameter: ``bucket_width`` or ``shift_range``.
    """
    valid_configs = filter_valid_configs(configs, label, schemas)
    column_rules = review_columns(valid_configs, label, schemas).select(
        *_COLUMN_KEY, "rule_name"
    )
    model = Classifier.fit(
        _apply_conservative_labels(column_rules).join(profiles, _COLUMN_KEY),
        _FEATURES,
        "rule_name",
    )

    new_profiles = profiles.filter(
        F.col("input_name") == canonical_name(configs.sparkSession, new_table)
    )
    rule_name = F.col("rule_name")
    resolved_configs = resolve_configs(valid_configs, label)
    width = _round_width(
        F.col("spread") * _estimate_width_ratio(resolved_configs, profiles)
    )
    return _choose_rules(
        null_safe_join(new_profiles, model.scores(new_profiles), model.used)
    ).select(
        "column_position",
        "column_name",
        rule_name,
        F.round(F.coalesce("confidence", F.lit(0.0)), 4).alias("confidence"),
        F.when(rule_name == Rule.BUCKET.value, width).alias("bucket_width"),
        F.when(
            rule_name == Rule.SHIFT.value, most_common_shift_range(resolved_configs)
        ).alias("shift_range"),
    )


def build_draft_spec(suggestions: DataFrame) -> DeidSpec:
    """Convert the suggestions for one table into a ``DeidSpec`` that can be stored or run."""
    rows = suggestions.orderBy("column_position").collect()
    rows_by_rule = {
        rule: [row for row in rows if row.rule_name == rule] for rule in Rule
    }
    return DeidSpec(
        masked=[row.column_name for row in rows_by_rule[Rule.MASK]],
        shifted=[row.column_name for row in rows_by_rule[Rule.SHIFT]],
        shift_range=next(
            (tuple(row.shift_range) for row in rows_by_rule[Rule.SHIFT]), (0, 0)
        ),
        removed=[row.column_name for row in rows_by_rule[Rule.REMOVE]],
        bucketed={
            row.column_name: row.bucket_width for row in rows_by_rule[Rule.BUCKET]
        },
    )


def _choose_rules(scores: DataFrame) -> DataFrame:
    """Select the best-scoring rule allowed for each column's type.

    Columns whose names differ only by a numeric suffix are treated as one repeated field. Their
    votes are pooled so that a low-cardinality identifier is not misclassified as a measurement.
    """
    column_window = Window.partitionBy("column_name")
    base_name_window = Window.partitionBy(
        F.regexp_replace("column_name", "[0-9]+$", ""), "label"
    )
    is_allowed = F.array_contains("allowed", F.col("label"))

    def normalize(weight: Column) -> Column:
        return F.when(is_allowed, weight) / F.sum(F.when(is_allowed, weight)).over(
            column_window
        )

    # Missing an identifier is the costlier error, so 'none' must outweigh all other rules combined.
    is_uncertain_none = (F.col("label") == Rule.NONE.value) & (
        F.col("confidence") <= 0.5
    )
    rank_window = column_window.orderBy(
        ~is_allowed, is_uncertain_none, F.desc("confidence"), "label"
    )
    # If no learned rule is allowed for the column's type, removal is the safe fallback.
    rule_name = F.when(is_allowed, F.col("label")).otherwise(Rule.REMOVE.value)
    return (
        scores.withColumn("vote", normalize(F.exp("score")))
        .withColumn("votes", F.sum("vote").over(base_name_window))
        .withColumn("confidence", normalize(F.col("votes")))
        .withColumn("choice", F.row_number().over(rank_window))
        .filter(F.col("choice") == 1)
        .withColumn("rule_name", rule_name)
    )


def _apply_conservative_labels(column_rules: DataFrame) -> DataFrame:
    """Keep a column's 'none' labels only if no config assigns it a rule."""
    has_rule = F.col("rule_name") != Rule.NONE.value
    has_any_rule = F.bool_or(has_rule).over(Window.partitionBy(_COLUMN_KEY))
    return column_rules.withColumn("counts", has_rule | ~has_any_rule).filter("counts")


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    stats_exprs = [
        _column_stats_sql(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    return (
        df.selectExpr(f"array({', '.join(stats_exprs)}) AS columns")
        .select(F.inline("columns"))
        .withColumn("input_name", F.lit(canonical_name(df.sparkSession, name)))
    )


def _column_stats_sql(position: int, field: StructField) -> str:
    """Return a SQL struct expression with one column's metadata and aggregate statistics."""
    column = quoted(field.name)
    data_type = field.dataType
    family = next(
        (
            name
            for name, types in _TYPE_FAMILIES.items()
            if isinstance(data_type, types)
        ),
        "other",
    )
    words = re.findall(r"[^\W\d_]+", field.name.lower())
    allowed_rules = [
        sql_string_literal(rule) for rule in Rule if not get_type_error(rule, data_type)
    ]
    hash_expr = (
        f"xxhash64(string({column}))" if family == "nested" else f"xxhash64({column})"
    )
    field_exprs = {
        "column_position": position,
        "column_name": sql_string_literal(field.name),
        "family": sql_string_literal(family),
        "last_word": sql_string_literal(words[-1] if words else ""),
        "allowed": f"array({', '.join(allowed_rules)})",
        "filled": f"count({column})",
        "different": f"hll_sketch_estimate(hll_sketch_agg(nvl2({column}, {hash_expr}, NULL)))",
        "deciles": "CAST(NULL AS ARRAY<DOUBLE>)",
        "with_digits": "CAST(NULL AS BIGINT)",
    }
    if isinstance(data_type, NumericType):
        finite_expr = (
            f"if(abs(double({column})) < double('inf'), double({column}), NULL)"
        )
        field_exprs["deciles"] = (
            f"percentile_approx({finite_expr}, array(0.1D, 0.9D), 1000)"
        )
    elif isinstance(data_type, StringType):
        field_exprs["with_digits"] = f"count_if({column} RLIKE '[0-9]')"
    return (
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in field_exprs.items())})"
    )


def _estimate_width_ratio(resolved_configs: DataFrame, profiles: DataFrame) -> float:
    widths = resolved_configs.select(
        canonical_input_name().alias("input_name"),
        F.inline(F.arrays_zip("bucketed", "widths")).alias("column_name", "width"),
    )
    ratio = F.try_divide(F.abs(F.col("width").cast("double")), "spread")
    median_ratio = (
        widths.join(profiles, _COLUMN_KEY)
        .agg(F.percentile_approx(ratio, 0.5))
        .first()[0]
    )
    return median_ratio or _DEFAULT_WIDTH_RATIO


def _round_width(width: Column) -> Column:
    """Round a width to the nearest of 1, 2, 5, 10, 20, 50, ... on a log scale."""
    clamped_width = F.greatest(width, F.lit(1.0))
    magnitude = F.pow(10, F.floor(F.log10(clamped_width)))
    multiplier = F.lit(10)
    for step, next_step in ((5, 10), (2, 5), (1, 2)):
        multiplier = F.when(
            clamped_width / magnitude < math.sqrt(step * next_step), step
        ).otherwise(multiplier)
    return (multiplier * magnitude).cast("long")


def most_common_shift_range(resolved_configs: DataFrame) -> Column:
    """Return the most common shift range in use with nonzero width, preferring the widest on ties."""
    low = F.array_min("bounds")
    high = F.array_max("bounds")
    ranges = resolved_configs.filter((F.size("shifted") > 0) & (low < high)).groupBy(
        F.array(low, high).alias("bounds")
    )
    most_common = ranges.count().orderBy(F.desc("count"), low - high, "bounds").first()
    return F.lit(
        most_common.bounds if most_common else list(_DEFAULT_SHIFT_RANGE)
    ).cast("array<long>")
