"""Tests for learning rules from approved configs. The small catalogs are synthetic."""

from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cloakroom.jobs import models_sql
from cloakroom.jobs.hospital import load_table
from cloakroom.learning.precedents import Precedents, get_approved_rules
from cloakroom.plans.config import CONFIG_SCHEMA
from tests.support import collect_rows, table
from tests.tables import Tables

CATALOG_SCHEMA = """table_id long, column_position int, column_name string, data_type string,
             row_count long, null_count long, distinct_count long"""
APPROVED_CONFIG_SCHEMA = StructType(
    [StructField("table_id", LongType()), *CONFIG_SCHEMA]
)
DEFAULT_COLUMNS = [
    (1, "visit_id", "bigint", 5000, 0, 5000),
    (2, "visit_date", "date", 5000, 10, 900),
    (3, "visit_cost", "double", 5000, 10, 2000),
    (4, "visit_note", "string", 5000, 10, 4000),
    (5, "visit_flag", "boolean", 5000, 0, 2),
]
DEFAULT_RULES = (
    ["visit_id"],
    ["visit_date"],
    [7, -7],
    ["visit_note"],
    ["visit_cost", "50"],
)


def create_catalog_df(spark, columns_by_table):
    rows = [
        (table_id, *column)
        for table_id, columns in columns_by_table.items()
        for column in columns
    ]
    return table(spark, CATALOG_SCHEMA, rows)


@pytest.fixture(scope="module")
def precedents(spark):
    valid_configs = [
        (table_id, "wards.visits", None, None, *DEFAULT_RULES) for table_id in range(20)
    ]
    invalid_configs = [
        (table_id, "no_database", *[None] * 7) for table_id in range(20, 90)
    ]
    catalog_df = create_catalog_df(spark, dict.fromkeys(range(90), DEFAULT_COLUMNS))
    return Precedents.learn(
        catalog_df,
        table(spark, APPROVED_CONFIG_SCHEMA, valid_configs + invalid_configs),
    )


def test_drafts_follow_valid_configs_where_column_types_allow(spark, precedents):
    names = ["ORDER_ID", "orderDate", "cost12", "orderNote", "flag"]
    renamed_columns = [
        (column[0], name, *column[2:])
        for column, name in zip(DEFAULT_COLUMNS, names, strict=True)
    ]
    retyped_columns = [
        (1, "visit_id", "array<string>", None, None, None),
        (2, "visit_date", "string", 0, 0, 0),
        (3, "visit_cost", "string", 9, 9, 0),
    ]
    catalog_df = create_catalog_df(
        spark,
        {100: renamed_columns[::-1], 101: retyped_columns, 102: [DEFAULT_COLUMNS[4]]},
    )
    renamed_draft, retyped_draft, flag_only_draft = sorted(
        collect_rows(precedents.draft(catalog_df))
    )

    assert renamed_draft[1:6] == (
        ["ORDER_ID"],
        ["orderDate"],
        [-7, 7],
        ["orderNote"],
        ["cost12", "50"],
    )
    assert flag_only_draft[1:] == ([], [], None, [], [], [])
    _, masked, shifted, shift_range, removed, bucketed, low_confidence = retyped_draft
    assert (shifted, shift_range, bucketed) == ([], None, [])
    assert "visit_id" in removed
    assert (
        sorted(masked + removed)
        == sorted(low_confidence)
        == ["visit_cost", "visit_date", "visit_id"]
    )


def test_suggests_removing_all_columns_without_approved_configs(spark):
    catalog_df = create_catalog_df(spark, {1: DEFAULT_COLUMNS})
    suggestions_df = Precedents.learn(
        catalog_df, table(spark, APPROVED_CONFIG_SCHEMA, [])
    ).suggest(catalog_df)
    assert (
        collect_rows(suggestions_df.select("rule_name", "confidence"))
        == [("remove", 0.0)] * 5
    )


def test_outperforms_name_lookup_baseline_on_later_approvals(spark, data_root):
    tables = Tables(data_root / "sf0.01")
    catalog_df = load_table(spark, tables.path, "catalog_columns")
    approved_df = load_table(spark, tables.path, "approved_configs")
    is_train = F.col("approved_on") < date(2024, 1, 1)
    precedents = Precedents.learn(catalog_df, approved_df.filter(is_train))
    predictions = precedents.suggest(
        get_approved_rules(catalog_df, approved_df.filter(~is_train))
    ).collect()

    baseline_rows = tables.rows(models_sql.TEST_RULES_WITH_NAME_BASELINE)
    approved_rules = [
        (row.table_id, row.column_name, row.approved_rule) for row in predictions
    ]
    assert sorted(approved_rules) == sorted(row[:3] for row in baseline_rows)
    accuracy = fmean(row.rule_name == row.approved_rule for row in predictions)
    baseline_accuracy = fmean(
        actual == predicted for *_, actual, predicted in baseline_rows
    )
    print(
        f"accuracy {accuracy:.3f} on {len(predictions)} columns, by name or type {baseline_accuracy:.3f}"
    )
    assert accuracy > max(baseline_accuracy, 0.75)
