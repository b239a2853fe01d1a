"""Tests for risk and drift reports, using synthetic data with results verifiable by hand."""

from datetime import date

from cloakroom.operators.dictionaries import build_dictionaries
from cloakroom.risk.codes import bound_by_known_values, count_matching_histories
from cloakroom.risk.profiles import estimate_percentiles, find_frequent_values
from cloakroom.utility.drift import (
    compute_census_drift,
    compute_readmission_drift,
    compute_summary_drift,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    create_single_column_df,
    get_executed_plan,
    table,
)


def day(day_of_month):
    return date(2024, 1, day_of_month)


def test_summary_drift_finds_median_at_either_end_of_bucket(spark, any_limits):
    values_by_group = {
        "first": [1.0, 2.0, 5.0, 14.0, 14.0],
        "last": [-14.0, -5.0, 0.0, 4.0],
        None: [-0.0, NAN, INF, None],
        "unusable": [NAN],
    }
    df = table(
        spark,
        "g string, v double",
        [(group, v) for group in values_by_group for v in values_by_group[group]],
    )
    assert_same_rows(
        compute_summary_drift(df, "g", "v", width=10),
        [
            ("first", 5, 7.2, 6.0, 5.0, 10.0, 2),
            ("last", 4, -3.75, -5.0, -5.0, -10.0, 1),
            (None, 1, 0.0, 0.0, 0.0, 0.0, 0),
        ],
    )


def test_census_excludes_discharge_day(spark):
    rows = [
        (day(1), day(3), 1),
        (day(9), day(10), -3),
        (day(5), day(5), 0),
        (day(5), None, 0),
    ]
    stays_df = table(
        spark, "g int, start date, end date, offset int", [(None, *row) for row in rows]
    )
    assert_same_rows(
        compute_census_drift(stays_df, "g", "start", "end", "offset").drop("g"),
        [
            (day(1), 1, 0),
            (day(2), 1, 1),
            (day(3), 0, 1),
            (day(6), 0, 1),
            (day(9), 1, 0),
        ],
    )


def test_shifted_duplicate_stay_is_not_counted_as_readmission(spark):
    rows = [
        ("copy", 1, "a", day(1), day(2), 0),
        ("copy", 1, "a", day(1), day(2), 3),
        ("lost", 2, "b", day(1), day(2), -1),
        ("later", 2, "c", day(7), day(8), 0),
        ("made up", 3, "d", day(1), day(2), 0),
        ("later", 3, "e", day(2), day(3), 1),
    ]
    stays_df = table(
        spark, "g string, p int, s string, start date, end date, offset int", rows
    )
    column_kwargs = {
        "group": "g",
        "person": "p",
        "stay": "s",
        "start": "start",
        "end": "end",
    }
    assert_same_rows(
        compute_readmission_drift(
            stays_df, **column_kwargs, offset="offset", within_days=5
        ).drop("row_count"),
        [
            ("copy", 0, 0, 0),
            ("lost", 1, 0, 0),
            ("made up", 0, 1, 0),
            ("later", 0, 0, 0),
        ],
    )


def test_unknown_values_are_bounded_by_nearest_known_values(spark):
    ids_df = create_single_column_df(spark, "long", [None, 10, 20, 30, 40, 50, 60])
    known_df = create_single_column_df(spark, "long", [20, 20, 50, 55, None]).select(
        "v"
    )
    assert_same_rows(
        bound_by_known_values(build_dictionaries(ids_df, ["v"])["v"], known_df),
        [
            (2, False, None, 20, 1),
            (3, True, 20, 20, 0),
            (4, False, 20, 50, 2),
            (5, False, 20, 50, 2),
            (6, True, 50, 50, 0),
            (7, False, 50, None, 1),
        ],
    )


def test_histories_match_on_row_counts_per_location_ignoring_order(spark):
    locations = {1: [1, 2, 2], 2: [2, 1, 2], 3: [1, 1, 2], 4: [None], 5: [0], None: [0]}
    df = table(
        spark,
        "p int, place int",
        [(person, location) for person in locations for location in locations[person]],
    )
    assert_same_rows(
        count_matching_histories(df, "p", "place"),
        [
            (1, 3, 2, 3, 2),
            (2, 3, 2, 3, 2),
            (3, 3, 2, 3, 1),
            (4, 1, 1, 2, 1),
            (5, 1, 1, 2, 1),
        ],
    )


def test_sketches_preserve_scan_parallelism(spark):
    df = spark.range(0, 1000, 1, 20).selectExpr("greatest(id, 299) AS v")
    percentiles_df = estimate_percentiles(df, ["v"], [50])
    frequent_df = find_frequent_values(df, ["v"], 0.1)
    assert "Coalesce" not in get_executed_plan(percentiles_df) + get_executed_plan(
        frequent_df
    )
    assert_same_rows(percentiles_df, [("v", 50, 1000, 499.0)])
    [(_, value, approx_count)] = frequent_df.collect()
    assert value == "299" and abs(approx_count - 300) <= 25


def test_sketches_handle_empty_input(spark):
    empty_df = create_single_column_df(spark, "double", [])
    assert_same_rows(estimate_percentiles(empty_df, ["v"], [50]), [("v", 50, 0, None)])
    assert find_frequent_values(empty_df, ["v"], 0.1).collect() == []
