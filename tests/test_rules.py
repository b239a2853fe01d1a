"""Tests for date shifting, column removal and bucketing on edge cases Spark's defaults mishandle."""

import hashlib
import math
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cloakroom import bucket_columns, draw_day_offset, remove_columns, shift_dates
from cloakroom.functions.numbers import bucket, truncate_to_half_step
from cloakroom.operators.rules import sample_people
from tests.support import (
    FEW_EXAMPLES,
    INF,
    NAN,
    create_single_column_df,
    settings,
    table,
    collect_values,
)


def nearest_multiple(value, width):
    steps = math.floor(abs(Fraction(value) / width) + Fraction(1, 2))
    return steps * abs(width) * (1 if value > 0 else -1)


@pytest.mark.parametrize("width", [10, -10])
def test_bucket_rounds_half_away_from_zero(spark, width):
    bucketed_df = bucket_columns(
        create_single_column_df(spark, "long", [5, 15, 25, -25, -4, None]), {"v": width}
    )
    assert repr(collect_values(bucketed_df)) == repr(
        [10.0, 20.0, 30.0, -30.0, 0.0, None]
    )


@pytest.mark.parametrize("data_type", ["float", "double"])
def test_bucket_preserves_nan_and_infinity_and_normalizes_negative_zero(
    spark, data_type
):
    bucketed_df = bucket_columns(
        create_single_column_df(spark, data_type, [NAN, INF, -INF, -0.0, -1.0]),
        {"v": 5},
    )
    assert repr(collect_values(bucketed_df)) == repr([NAN, INF, -INF, 0.0, 0.0])


def test_bucket_rounds_correctly_at_double_precision_limits(spark):
    values = [math.nextafter(0.5, 0), 0.5, 2.0**52 + 1]
    bucketed_df = bucket_columns(
        create_single_column_df(spark, "double", values), {"v": 1}
    )
    assert collect_values(bucketed_df) == [0, 1, 2**52 + 1]


def test_bucket_preserves_decimal_scale_and_widens_precision(spark):
    amounts_df = create_single_column_df(
        spark, "decimal(5,2)", map(Decimal, ["12.49", "12.50", "999.99"])
    )
    bucketed_df = bucket_columns(amounts_df, {"v": 5})
    assert dict(bucketed_df.dtypes)["v"] == "decimal(38,2)"
    assert list(map(str, collect_values(bucketed_df))) == ["10.00", "15.00", "1000.00"]


@FEW_EXAMPLES
@given(
    width=st.integers(1, 10**6),
    steps=st.lists(st.integers(-(10**12), 10**12), min_size=1),
    scale=st.sampled_from([0, 2, 9, 18]),
)
def test_bucket_rounds_decimals_exactly_at_and_near_ties(spark, width, steps, scale):
    ties = [(2 * step + 1) * width * 10**scale // 2 for step in steps]
    values = [
        Decimal(f"{tie + delta}E-{scale}") for tie in ties for delta in (-1, 0, 1)
    ]
    bucketed_df = bucket_columns(
        create_single_column_df(spark, f"decimal(38,{scale})", values), {"v": width}
    )
    assert collect_values(bucketed_df) == [
        nearest_multiple(value, width) for value in values
    ]


@FEW_EXAMPLES
@given(
    width=st.integers(1, 5000),
    values=st.lists(st.floats(-1e9, 1e9)),
    factor=st.integers(1, 64),
)
def test_raw_and_half_step_truncated_doubles_round_to_nearest_bucket(
    spark, width, values, factor
):
    bucket_width = width * factor
    values = [
        *values,
        bucket_width / 2,
        -bucket_width / 2,
        math.nextafter(bucket_width * 1.5, 0),
    ]
    df = create_single_column_df(spark, "double", values).withColumns(
        {
            "direct": bucket(F.col("v"), bucket_width),
            "stepped": bucket(truncate_to_half_step(F.col("v"), width), bucket_width),
        }
    )
    expected = [nearest_multiple(value, bucket_width) for value in values]
    assert collect_values(df, "direct") == collect_values(df, "stepped") == expected


def test_removed_columns_become_null_longs_and_keep_their_position(spark):
    df = table(
        spark, "a array<int>, b string, c struct<x int>", [([1], "kept", {"x": 1})]
    )
    result_df = remove_columns(df, ["a", "c"])
    assert result_df.dtypes == [("a", "bigint"), ("b", "string"), ("c", "bigint")]
    assert result_df.collect() == [(None, "kept", None)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
@pytest.mark.parametrize(
    ("data_type", "before", "after"),
    [
        ("date", date(2024, 2, 28), date(2024, 2, 29)),
        (
            "timestamp_ntz",
            datetime(2024, 3, 9, 2, 30, 0, 7),
            datetime(2024, 3, 10, 2, 30, 0, 7),
        ),
        (
            "timestamp",
            datetime(2024, 3, 9, 17, tzinfo=UTC),
            datetime(2024, 3, 10, 17, tzinfo=UTC),
        ),
    ],
)
def test_date_shift_is_independent_of_session_time_zone(
    spark, zone, data_type, before, after
):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = create_single_column_df(spark, data_type, [before, None])
        shifted_df = shift_dates(df, ["v"], 1, 1, key="n")
        assert shifted_df.dtypes == df.dtypes
        assert collect_values(shifted_df) == [after, None]


def offsets(spark, num_rows, *bounds, seed=None):
    offsets_df = draw_day_offset(
        spark.range(num_rows).toDF("n"), *bounds, seed=seed, key="n"
    )
    return collect_values(offsets_df, "offset_days")


def test_offsets_are_determined_by_seed_and_key_regardless_of_bound_order(spark):
    digests = [hashlib.sha256(f"s:{key}".encode()).hexdigest() for key in range(300)]
    expected = [
        nearest_multiple(int(digest[:13], 16) / 2**52 * 9 - 7, 1) for digest in digests
    ]
    assert (
        offsets(spark, 300, -7, 2, seed="s")
        == offsets(spark, 300, 2, -7, seed="s")
        == expected
    )


def test_unseeded_offsets_differ_between_calls(spark):
    assert offsets(spark, 100, -15, 15) != offsets(spark, 100, -15, 15)


def test_boundary_offsets_are_half_as_frequent_as_interior_offsets(spark):
    counts = Counter(offsets(spark, 40_000, -2, 2, seed=1))
    assert counts == pytest.approx(
        {-2: 5000, -1: 10_000, 0: 10_000, 1: 10_000, 2: 5000}, rel=0.05
    )


def test_sampling_keeps_all_rows_per_person_and_is_consistent_across_subsets(spark):
    people_df = create_single_column_df(spark, "long", [None, *range(400), *range(400)])
    sampled_counts = Counter(
        collect_values(sample_people(people_df, "v", 0.25, seed=3))
    )
    subset_sample = set(
        collect_values(sample_people(people_df.filter("v < 100"), "v", 0.25, seed=3))
    )
    assert set(sampled_counts.values()) == {2}
    assert 70 < len(sampled_counts) < 130
    assert subset_sample == {person for person in sampled_counts if person < 100}
