"""Tests for row ID assignment and running totals."""

import random
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cloakroom import DeidSpec, add_row_id, deidentify, write_output
from cloakroom.custody.audit import audit_release
from cloakroom.operators.numbering import (
    AddressRun,
    add_running_totals,
    sort_into_ranges,
    addresses_to_positions,
)
from cloakroom.settings import BROADCAST_BYTES
from tests.support import (
    INF,
    NAN,
    assert_numbered,
    assert_same_rows,
    get_max_partition_fraction,
    local_path,
    create_single_column_df,
    get_executed_plan,
    settings,
    table,
    collect_values,
)


def test_row_ids_follow_sort_order_with_null_then_nan_first(spark, any_limits):
    df = create_single_column_df(spark, "double", [INF, NAN, 1.0, None, -INF, 1.0])
    numbered_df = add_row_id(df, order_by=["v", "n"])
    assert numbered_df.dtypes == [("row_id", "bigint"), *df.dtypes]
    assert collect_values(numbered_df, "row_id") == [6, 2, 4, 1, 3, 5]


@pytest.mark.parametrize("order_by", [None, ["v"]])
def test_row_ids_are_consecutive_with_duplicates_and_empty_partitions(
    spark, small_limits, order_by
):
    filtered_df = spark.range(0, 600, 1, 12).filter("id NOT BETWEEN 100 AND 349")
    duplicates_df = filtered_df.select(F.lit(1).alias("v"))
    assert_numbered(
        [row.row_id for row in add_row_id(duplicates_df, order_by).collect()]
    )


def test_add_row_id_rejects_existing_row_id_column(spark):
    with pytest.raises(ValueError, match="row_id"):
        add_row_id(spark.range(1).toDF("Row_ID"))


@pytest.mark.parametrize("split_bytes", [2_000, 20_000, 200_000])
@pytest.mark.parametrize("order_by", [None, ["id"]])
def test_output_is_sorted_across_files_for_any_staging_split_size(
    spark, sandbox, any_limits, split_bytes, order_by
):
    split_conf = {
        "parquet.block.size": "2048",
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, split_conf):
        numbered_df = add_row_id(
            spark.range(0, 20_000, 1, 3).filter("id > 1500"), order_by
        )
        write_output(numbered_df, sandbox.name("output"), in_order=not order_by)
    files = sorted(sandbox.read("output").inputFiles())
    written_rows = [
        row for path in files for row in pq.read_table(local_path(path)).to_pylist()
    ]
    assert [row["row_id"] for row in written_rows] == list(range(1, 18_500))
    assert numbered_df.orderBy("row_id").toArrow().to_pylist() == written_rows


@pytest.mark.parametrize("rows", [2_000, 60_000, 1_000_000])
@pytest.mark.parametrize("partition_by", [[], ["site"]])
def test_shuffled_wide_rows_are_sorted_across_files_at_any_size(
    spark, sandbox, rows, partition_by
):
    wide_df = spark.range(1, rows + 1).selectExpr(
        "id AS row_id", "repeat(hex(xxhash64(id)), 8) AS filler", "id % 2 AS site"
    )
    write_output(wide_df.repartition("row_id"), sandbox.name("output"), partition_by)
    ids_by_dir = defaultdict(list)
    for path in map(local_path, sorted(sandbox.read("output").inputFiles())):
        ids_by_dir[path.parent] += pq.read_table(path, columns=["row_id"])[
            "row_id"
        ].to_pylist()
    assert sum(map(len, ids_by_dir.values())) == rows
    assert all(ids == sorted(ids) for ids in ids_by_dir.values())


def test_row_and_running_total_offsets_respect_broadcast_limit(spark, any_limits):
    broadcast_enabled = BROADCAST_BYTES.get(spark) > 0
    positions_df = addresses_to_positions(
        spark.range(4), "id", [AddressRun(2, 2), AddressRun(0, 2)]
    )
    assert ("Broadcast" in get_executed_plan(positions_df)) == broadcast_enabled
    assert_numbered([row.id for row in positions_df.collect()])
    totals_df = add_running_totals(spark.range(40), ["id"], {"total": F.col("id")})
    assert ("Broadcast" in get_executed_plan(totals_df)) == broadcast_enabled


def test_output_matches_mapping_despite_task_retries_and_random_row_order(
    spark, any_limits
):
    def reorder_rows_and_fail_once(batches):
        for batch in batches:
            yield batch.take(
                random.SystemRandom().sample(range(len(batch)), len(batch))
            )
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("made-up loss of an executor")

    df = spark.range(0, 300, 1, 3).select("id", (F.col("id") % 7).alias("person"))
    release = deidentify(
        df.mapInArrow(reorder_rows_and_fail_once, df.schema),
        DeidSpec(masked=["person"]),
    )
    rows = release.output.collect()
    assert_numbered([row.row_id for row in rows])
    assert sorted(row[1:] for row in rows) == [(n, n % 7 + 1) for n in range(300)]
    assert audit_release(release, ["person"]).isEmpty()


def test_hot_key_is_split_across_range_partitions(spark, small_limits):
    df = spark.range(0, 24_000, 1, 24).select(
        F.expr("if(id % 3 = 0, 500, id)").alias("key")
    )
    assert get_max_partition_fraction(sort_into_ranges(df, [F.col("key")])) < 0.2


@pytest.mark.parametrize("within", [[], ["g"]])
def test_running_totals_accumulate_across_range_partitions(spark, any_limits, within):
    rows = [
        ([None, "hot", "hot", "hot", f"rare{n}"][n % 5], n, n % 7 - 2)
        for n in range(300)
    ]
    expected = []
    for group in {row[0] if within else None for row in rows}:
        group_rows = [row for row in rows if not within or row[0] == group]
        totals = accumulate(row[2] for row in group_rows)
        expected += [
            (*row, total) for row, total in zip(group_rows, totals, strict=True)
        ]
    df = table(spark, "g string, n int, amount int", rows)
    assert_same_rows(
        add_running_totals(df, ["n"], {"total": F.col("amount")}, within), expected
    )
