"""Tests for salted joins, date-window aggregation and connected components."""

import random
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from cloakroom import add_row_id
from cloakroom.operators.components import find_roots
from cloakroom.operators.joins import (
    skew_aware_inner_join,
    balanced_join,
    hot_keys,
    hot_keys_of_counts,
    null_safe_join,
)
from cloakroom.operators.nearby import summarize_nearby
from tests.support import (
    NAN,
    assert_same_rows,
    get_max_partition_fraction,
    create_single_column_df,
    get_executed_plan,
    settings,
    table,
)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, small_limits, how):
    df = create_single_column_df(
        spark, "double", [None, NAN, 0.0, -0.0, 1.0, 2.0] * 20 + [3.0, 4.0]
    )
    lookup_df = create_single_column_df(
        spark, "double", [None, NAN, -0.0, 1.0, 1.0, 3.0]
    ).toDF("m", "v")
    assert len(hot_keys(df, ["v"])) == 5
    unsalted_df = null_safe_join(df, lookup_df, ["v"], how)
    assert_same_rows(balanced_join(df, lookup_df, ["v"], how), unsalted_df)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, small_limits, hot_key):
    df = spark.range(0, 9600, 1, 32).select(
        F.expr(f"if(id % 3 = 0, {hot_key}, id)").alias("key")
    )
    lookup_df = spark.range(9600).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    assert get_max_partition_fraction(null_safe_join(df, lookup_df, ["key"])) > 0.4
    assert get_max_partition_fraction(balanced_join(df, lookup_df, ["key"])) < 0.2


def test_hot_key_in_single_input_partition_is_redistributed(spark, small_limits):
    duplicates_df = spark.range(0, 4000, 1, 1).select(F.lit(7).cast("long").alias("id"))
    df = spark.range(0, 8000, 1, 16).union(duplicates_df)
    lookup_df = spark.range(8000).withColumn("found", F.lit(1))
    assert get_max_partition_fraction(balanced_join(df, lookup_df, ["id"])) < 0.25
    rows_per_file_df = add_row_id(df, ["id"]).groupBy(F.input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 0.25 * 12_000


def test_inner_join_with_hot_keys_on_both_sides(spark, small_limits):
    left_df = create_single_column_df(spark, "int", [1] * 30 + [2] * 2 + [3] * 12 + [4])
    right_df = create_single_column_df(
        spark, "int", [1] * 2 + [2] * 30 + [3] * 12 + [5]
    ).toDF("m", "v")
    unsalted_df = null_safe_join(left_df, right_df, ["v"], "inner")
    assert_same_rows(skew_aware_inner_join(left_df, right_df, ["v"]), unsalted_df)


def test_hot_key_detection_runs_only_for_shuffle_joins(spark):
    mock_find_hot = mock.Mock(return_value={})
    joined_df = balanced_join(
        spark.range(10**9), spark.range(10), ["id"], find_hot=mock_find_hot
    )
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    mock_find_hot.assert_not_called()
    balanced_join(
        spark.range(10**9), spark.range(10**8), ["id"], find_hot=mock_find_hot
    )
    mock_find_hot.assert_called_once()


def test_hot_key_limit_scales_with_shuffle_partitions(spark, small_limits):
    counts_df = spark.range(5000).withColumn("rows", F.col("id") + 100)
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert len(hot_keys_of_counts(counts_df, ["id"], F.col("rows"))) == 4000


def test_balanced_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        balanced_join(spark.range(1), spark.range(1), ["id"], "full")


def test_summarize_nearby_matches_brute_force(spark, any_limits):
    rng = random.Random(1)
    days = [None, *[date(2024, 2, 20) + timedelta(days=n) for n in range(40)]]
    events, probes = (
        [(rng.choice([None, 1, 1, 1, 2]), rng.choice(days), n) for n in range(80)]
        for _ in range(2)
    )
    expected = []
    for key, day, probe_id in probes:
        matches = [
            value
            for event_key, event_day, value in events
            if key
            and day
            and event_day
            and key == event_key
            and -1 <= (event_day - day).days <= 2
        ]
        expected.append(
            (
                probe_id,
                *(
                    (len(matches), min(matches), max(matches))
                    if matches
                    else [None] * 3
                ),
            )
        )

    probes_df = table(spark, "key int, asked date, n int", probes)
    summaries_df = summarize_nearby(
        probes_df,
        table(spark, "key int, happened date, value int", events),
        ["key"],
        probe_date="asked",
        event_date="happened",
        days=(-1, 2),
        value="value",
        into="near",
    )
    joined_df = balanced_join(probes_df, summaries_df, ["key", "asked"])
    assert_same_rows(joined_df.select("n", "near.*"), expected)


def test_component_root_is_min_id_for_chains_stars_and_cycles(spark, any_limits):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(2**62, leaf) for leaf in range(100, 200)],
        *[(1, 2), (2, 3), (3, 1), (2, 1), (1, 2), (5, 5), (6, None), (None, None)],
    ]
    rng.shuffle(edges)
    assert_same_rows(
        find_roots(table(spark, "a long, b long", edges), "a", "b"),
        [
            *[(node, 1000) for node in range(1001, 1300)],
            *[(node, 100) for node in (*range(101, 200), 2**62)],
            *[(2, 1), (3, 1)],
        ],
    )
