"""Learn column rules for an entire data catalog from previously approved configs.

The catalog has one row per column of each table: ``table_id``, ``column_name``, ``data_type``,
``column_position`` and the counts ``row_count``, ``null_count`` and ``distinct_count``. The tables
themselves are never read, so no raw values are needed. Drafts require manual review.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.learning.advice import most_common_shift_range
from cloakroom.learning.classifier import Classifier
from cloakroom.operators.joins import balanced_join
from cloakroom.plans import config
from cloakroom.plans.spec import Rule
from cloakroom.staging import stage

_FEATURES = ["first_word", "last_word", "profile"]

# Type families that determine rule compatibility, as regexes over SQL type names.
_TYPE_FAMILIES = {
    "temporal": "^(date|timestamp)",
    "integer": r"^(tiny|small|big)?int(eger)?\b",
    "fraction": "^(float|double|decimal)",
    "nested": "^(array|struct|map|variant|interval)",
}


@dataclass(frozen=True)
class Precedents:
    """Predicts rules from a column's name, type and profile, based on approved configs."""

    rules: Classifier
    widths: Classifier
    shift_range: Column

    @classmethod
    def learn(cls, catalog: DataFrame, approved_configs: DataFrame) -> "Precedents":
        """Fit on the valid ``approved_configs``. Expects at most one config per ``table_id``."""
        train_df = stage(_with_features(get_approved_rules(catalog, approved_configs)))
        return cls(
            Classifier.fit(train_df, _FEATURES, "approved_rule"),
            Classifier.fit(train_df, _FEATURES, "approved_width"),
            most_common_shift_range(_filter_valid_configs(approved_configs)),
        )

    def suggest(self, catalog: DataFrame) -> DataFrame:
        """Add the most likely type-compatible ``rule_name`` to each catalog row.

        Missing an identifier is the costlier error, so a column is left unchanged only if that is
        more likely than all other rules combined. If no learned rule is compatible with a column,
        the suggestion is to remove it, with a ``confidence`` of 0.
        """
        used_features = self.rules.used
        scores = F.collect_list(F.struct("score", "label")).alias("scores")
        scores_by_features = stage(
            self.rules.scores(_with_features(catalog))
            .groupBy(*used_features)
            .agg(scores)
        )

        compatible_scores = F.array_sort(
            F.filter(
                "scores", lambda candidate: _is_rule_compatible(candidate["label"])
            )
        )
        total = F.aggregate(
            "scores.score", F.lit(0.0), lambda acc, score: acc + F.exp(score)
        )

        def get_probability(candidate: Column) -> Column:
            return F.exp(candidate["score"]) / F.col("total")

        def is_safe(candidate: Column) -> Column:
            return (candidate["label"] != Rule.NONE.value) | (
                get_probability(candidate) > 0.5
            )

        return (
            balanced_join(_with_features(catalog), scores_by_features, used_features)
            .withColumn("scores", compatible_scores)
            .withColumn("total", total)
            .withColumn("best", F.array_max(F.filter("scores", is_safe)))
            .select(
                *catalog.columns,
                F.coalesce("best.label", F.lit(Rule.REMOVE.value)).alias("rule_name"),
                F.round(F.zeroifnull(get_probability(F.col("best"))), 4).alias(
                    "confidence"
                ),
            )
        )

    def draft(self, catalog: DataFrame, confidence_threshold: float = 0.8) -> DataFrame:
        """Return the five rule fields of a config for each ``table_id``, in column order.

        ``doubtful_columns`` lists the columns with a confidence below ``confidence_threshold``.
        Each task collects the column names of one table at a time.
        """
        suggestions = self.widths.predict(
            _with_features(stage(self.suggest(catalog))), "width"
        )
        column_struct = F.struct(
            "column_position", "column_name", "rule_name", "width", "confidence"
        )
        sorted_columns = F.array_sort(F.collect_list(column_struct))
        tables = suggestions.groupBy("table_id").agg(sorted_columns.alias("columns"))

        def filter_by_rule(rule: Rule) -> Column:
            return F.filter("columns", lambda column: column["rule_name"] == rule.value)

        def to_name_width_pair(column: Column) -> Column:
            return F.array(column["column_name"], column["width"].cast("string"))

        low_confidence_columns = F.filter(
            "columns", lambda column: column["confidence"] < confidence_threshold
        )
        return tables.select(
            "table_id",
            filter_by_rule(Rule.MASK)["column_name"].alias(config.MASKED),
            filter_by_rule(Rule.SHIFT)["column_name"].alias(config.SHIFTED),
            F.when(F.size(filter_by_rule(Rule.SHIFT)) > 0, self.shift_range).alias(
                config.SHIFT_RANGE
            ),
            filter_by_rule(Rule.REMOVE)["column_name"].alias(config.REMOVED),
            F.flatten(
                F.transform(filter_by_rule(Rule.BUCKET), to_name_width_pair)
            ).alias(config.BUCKETED),
            low_confidence_columns["column_name"].alias("doubtful_columns"),
        )


def get_approved_rules(catalog: DataFrame, approved_configs: DataFrame) -> DataFrame:
    """Return catalog rows with a valid config, adding ``approved_rule`` and ``approved_width``."""
    column_name = F.col("column_name")
    approved_rule = F.lit(Rule.NONE.value)
    for rule, rule_columns in config.RULE_LISTS.items():
        approved_rule = F.when(
            F.array_contains(rule_columns, column_name), rule.value
        ).otherwise(approved_rule)
    width = F.get("widths", (F.array_position("bucketed", column_name) - 1).cast("int"))
    return catalog.join(_filter_valid_configs(approved_configs), "table_id").select(
        *catalog.columns,
        approved_rule.alias("approved_rule"),
        width.alias("approved_width"),
    )


def _filter_valid_configs(approved_configs: DataFrame) -> DataFrame:
    fields = [
        name for name in config.CONFIG_SCHEMA.names if name in approved_configs.columns
    ]
    resolved_configs = config.resolve_configs(
        approved_configs.select("table_id", *fields), "table_id"
    )
    return resolved_configs.filter(F.col("fault").isNull())


def _with_features(catalog: DataFrame) -> DataFrame:
    """Add each column name's first and last word (in any case style) and a coarse ``profile``."""
    spaced_name = F.regexp_replace("column_name", r"(?<=\p{Ll})(?=\p{Lu})", " ")
    words = F.regexp_extract_all(F.lower(spaced_name), F.lit(r"\p{L}+"), 0)
    distinct_ratio = F.try_divide(
        "distinct_count", F.col("row_count") - F.col("null_count")
    )
    cardinality = (
        F.when(F.col("distinct_count") <= 30, "few")
        .when(distinct_ratio >= 0.9, "unique")
        .when(F.col("distinct_count") <= 3000, "some")
        .when(F.col("distinct_count").isNotNull(), "many")
    )
    return catalog.withColumns(
        {
            "first_word": F.get(words, 0),
            "last_word": F.try_element_at(words, F.lit(-1)),
            "profile": F.concat_ws(" ", _type_family(), cardinality),
        }
    )


def _type_family() -> Column:
    family = type_name = F.lower("data_type")
    for name, pattern in _TYPE_FAMILIES.items():
        family = F.when(type_name.rlike(pattern), name).otherwise(family)
    return family


def _is_rule_compatible(rule: Column) -> Column:
    return (
        F.when(rule == Rule.SHIFT.value, _type_family() == "temporal")
        .when(rule == Rule.BUCKET.value, _type_family().isin("integer", "fraction"))
        .when(rule == Rule.MASK.value, _type_family() != "nested")
        .otherwise(True)
    )
