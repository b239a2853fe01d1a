"""Tests for row ID bitmaps and Bloom filters on join keys."""

import pytest
from pyspark.sql import functions as F

from cloakroom.operators.bitmaps import RowIdSet, apply_bloom_filter
from cloakroom.operators.joins import stage_matching_rows
from tests.support import (
    NAN,
    assert_same_rows,
    create_single_column_df,
    table,
    collect_values,
)


def test_row_id_set_is_exact_at_word_and_block_boundaries(spark, any_limits):
    members = [(n,) for n in (1, 63, 64, 127, 1023, 1024, 2**40)]
    non_members = [
        (n,) for n in (*range(1, 2100), 2**40 + 1, 2**41) if (n,) not in members
    ]
    row_ids = RowIdSet.of(table(spark, "row_id long", members * 2))
    df = table(spark, "row_id long", members + non_members)
    assert_same_rows(row_ids.pick(df), members)
    assert_same_rows(row_ids.drop(df), non_members)


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).withColumn("key", F.nullif("id", F.lit(0)).cast("string"))
    filtered_df = apply_bloom_filter(df, df.filter("id % 10 = 0"), ["key"])
    assert filtered_df.filter("id % 10 = 0").count() == 5000
    assert filtered_df.count() < 5500


@pytest.mark.parametrize(
    ("stored", "wanted", "found"),
    [
        (("double", [0.0, NAN, None, 1.0]), ("double", [-0.0, -NAN, None]), [0, 1, 2]),
        (("long", [1, 2]), ("int", [2]), [1]),
    ],
)
def test_equal_keys_with_different_bit_patterns_match(
    spark, small_limits, stored, wanted, found
):
    matched_df = stage_matching_rows(
        create_single_column_df(spark, *stored),
        create_single_column_df(spark, *wanted),
        ["v"],
    )
    assert collect_values(matched_df, "n") == found
