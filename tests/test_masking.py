"""Tests for masking codes, code dictionaries and mapping tables."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cloakroom import DeidSpec, add_row_id, build_mapping, deidentify, mask_columns
from cloakroom.custody.tracing import restore_originals
from cloakroom.operators.dictionaries import (
    serialize_dictionary,
    build_dictionaries,
    extend_dictionaries,
)
from cloakroom.operators.masking import attach_codes, mask_across_tables
from cloakroom.settings import BROADCAST_BYTES
from tests.support import (
    FEW_EXAMPLES,
    INF,
    NAN,
    SMALL_LIMITS,
    assert_same_rows,
    create_single_column_df,
    get_executed_plan,
    settings,
    table,
    collect_values,
)

# Distinct values of each type, sorted by expected code.
SORTED_VALUES_BY_TYPE = {
    "long": [None, -(2**63), 9, 10, 2**53, 2**53 + 1],
    "string": [None, "", " ", "10", "9", "B", "a", "é", "é", "ｚ", "\U0001f600"],
    "double": [None, NAN, -INF, -1e300, 0.0, 5e-324, 0.1 + 0.2, 1e7, INF],
    "float": [None, NAN, -INF, 0.5, INF],
    "decimal(38,9)": [
        None,
        Decimal("-0.5"),
        Decimal("0.000000001"),
        Decimal(9),
        Decimal(10),
    ],
    "boolean": [None, False, True],
    "binary": [None, b"", b"\x00", b"\x00\x00", b"\x7f", b"\xff"],
    "date": [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)],
    "timestamp_ntz": [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ],
    "timestamp": [
        None,
        *[datetime(2024, 11, 3, hour, 30, tzinfo=UTC) for hour in (5, 6)],
    ],
    "interval day to second": [None, timedelta(days=-1), timedelta(microseconds=1)],
}


@pytest.fixture
def every_type(spark):
    """Return a DataFrame cycling backward through each type's values, and the expected codes."""
    schema = ", ".join(
        f"c{i} {data_type}" for i, data_type in enumerate(SORTED_VALUES_BY_TYPE)
    )
    rows = [
        [values[-n % len(values)] for values in SORTED_VALUES_BY_TYPE.values()]
        for n in range(40)
    ]
    expected_codes = [
        tuple(-n % len(values) + 1 for values in SORTED_VALUES_BY_TYPE.values())
        for n in range(40)
    ]
    return table(spark, schema, rows), expected_codes


def test_codes_follow_sort_order_of_each_type(every_type, any_limits):
    df, expected_codes = every_type
    masked_df = mask_columns(df, df.columns)
    assert {data_type for _, data_type in masked_df.dtypes} == {"bigint"}
    assert_same_rows(masked_df, expected_codes)


def test_all_types_round_trip_through_mapping(every_type):
    df, _ = every_type
    release = deidentify(df, DeidSpec(masked=df.columns))
    restored_df = restore_originals(release, df.schema, df.columns).drop("row_id")
    assert restored_df.dtypes == df.dtypes
    assert sorted(map(repr, restored_df.toArrow().to_pylist())) == sorted(
        map(repr, df.toArrow().to_pylist())
    )


def test_release_codes_are_unchanged_above_broadcast_limit(every_type, small_limits):
    df, expected_codes = every_type
    assert_same_rows(
        deidentify(df, DeidSpec(masked=df.columns)).output.drop("row_id"),
        expected_codes,
    )


@pytest.mark.parametrize("copies", [1, 10])
def test_zeros_nans_and_nulls_each_get_one_code_above_broadcast_limit(
    spark, small_limits, copies
):
    df = create_single_column_df(
        spark, "double", [0.0, -0.0, NAN, -NAN, None] * copies + [-1.0, 1.0]
    )
    output = deidentify(df.toDF("n", "a.b"), DeidSpec(masked=["a.b"])).output
    assert collect_values(output, "a.b") == [4, 4, 2, 2, 1] * copies + [3, 5]


def test_positive_and_negative_zero_share_a_code(spark, any_limits):
    assert (
        collect_values(
            mask_columns(
                create_single_column_df(spark, "double", [0.0, -0.0] * 10), ["v"]
            )
        )
        == [1] * 20
    )


def test_strings_are_ranked_in_binary_order_regardless_of_collation(spark):
    df = create_single_column_df(spark, "string", ["a", "A", "B"]).withColumn(
        "v", F.collate("v", "UTF8_LCASE")
    )
    assert collect_values(mask_columns(df, ["v"])) == [3, 1, 2]


@FEW_EXAMPLES
@given(
    values=st.lists(st.none() | st.integers(-20, 20), max_size=200),
    partitions=st.integers(1, 9),
)
def test_codes_equal_dense_rank_under_any_partitioning(spark, values, partitions):
    sorted_values = sorted(set(values), key=lambda value: (value is not None, value))
    with settings(spark, SMALL_LIMITS):
        masked_df = mask_columns(
            create_single_column_df(spark, "int", values).repartition(partitions), ["v"]
        )
        assert collect_values(masked_df) == [
            sorted_values.index(value) + 1 for value in values
        ]


def test_secret_permutes_codes_deterministically(spark):
    df = create_single_column_df(spark, "long", [None, *range(50)])
    codes_a, codes_a_rerun, codes_b = (
        collect_values(mask_columns(df, ["v"], secret)) for secret in ("a", "a", "b")
    )
    assert codes_a == codes_a_rerun != codes_b
    assert codes_a[0] == 1
    assert codes_a != sorted(codes_a) == list(range(1, 52))


def test_mapping_has_a_row_per_cell_and_a_code_for_null(spark):
    df = add_row_id(create_single_column_df(spark, "long", [10, 9, None, 10]), ["n"])
    assert_same_rows(
        build_mapping(df, ["v"]),
        [
            (1, "v", "10", "3"),
            (2, "v", "9", "2"),
            (3, "v", None, "1"),
            (4, "v", "10", "3"),
        ],
    )


def test_codes_are_shared_across_tables_with_different_integer_types(spark):
    tables = {
        "a": create_single_column_df(spark, "int", [5, 7]),
        "b": create_single_column_df(spark, "long", [2**40, 7, 6]),
    }
    masked_tables, _ = mask_across_tables(tables, "v")
    assert [collect_values(df) for df in masked_tables.values()] == [[1, 3], [4, 3, 2]]


def test_extend_dictionaries_keeps_existing_codes_and_appends_in_order(
    spark, any_limits
):
    dictionaries = build_dictionaries(
        create_single_column_df(spark, "double", [5.0, 0.0, 9.0]), ["v"]
    )
    existing_codes_df = serialize_dictionary("v", dictionaries["v"])
    new_batch_df = create_single_column_df(
        spark, "double", [7.0, 5.0, None, -0.0, NAN, 7.0]
    )
    extended = extend_dictionaries(
        new_batch_df, existing_codes_df.union(existing_codes_df), {"v": 3}
    )
    assert collect_values(attach_codes(new_batch_df, extended).masked()) == [
        6,
        2,
        4,
        1,
        5,
        6,
    ]


def test_value_missing_from_dictionary_raises(spark):
    dictionaries = build_dictionaries(
        create_single_column_df(spark, "long", [1]), ["v"]
    )
    with pytest.raises(Exception, match="the input changed"):
        attach_codes(
            create_single_column_df(spark, "long", [1, 2]), dictionaries
        ).masked().collect()


def test_many_broadcast_dictionaries_preserve_partitioning(spark):
    columns = [f"c{i}" for i in range(1, 15)]
    df = spark.range(0, 60, 1, 3).withColumns(
        {name: F.col("id") % int(name[1:]) for name in columns}
    )
    masked_df = mask_columns(df, columns).select(F.spark_partition_id(), "*")
    assert_same_rows(
        masked_df, [(n // 20, n, *[n % m + 1 for m in range(1, 15)]) for n in range(60)]
    )
    assert (
        masked_df.join(df.hint("merge"), "id")
        .union(masked_df.join(df, "id"))
        .distinct()
        .count()
        == 60
    )


def test_only_dictionaries_within_size_limit_are_broadcast(spark, small_limits):
    df = table(
        spark, "short string, long string", [(str(n), str(n) * 2000) for n in range(10)]
    )
    with settings(spark, {BROADCAST_BYTES.key: "5000"}):
        plan = get_executed_plan(mask_columns(df, df.columns))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (1, 1)


def test_uses_shuffled_hash_join_when_dictionary_partitions_fit_in_memory(
    spark, small_limits
):
    values = [None] * 50 + list(range(100))
    with settings(spark, {BROADCAST_BYTES.key: "5000"}):
        masked_df = mask_columns(create_single_column_df(spark, "long", values), ["v"])
    assert "ShuffledHashJoin" in get_executed_plan(masked_df)
    assert collect_values(masked_df) == [1] * 50 + list(range(2, 102))
