"""Tests for shuffle volume when publishing and updating a release. All visit data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cloakroom import DeidSpec, JobConfig, run_job
from cloakroom.custody.erasure import erase_people
from cloakroom.custody.feed import ChangeFeed
from cloakroom.custody.increments import append_rows, merge_changes
from cloakroom.plans.job import prepare_job
from cloakroom.settings import BROADCAST_BYTES
from cloakroom.sources import tables
from tests.support import assert_same_rows, settings, measure_shuffle, get_staging_dirs

ROWS = 20_000
SPEC = DeidSpec(masked=["visit", "person"])
FEED = ChangeFeed(key="visit", version="version", sequence="change", deleted="deleted")

# Lower bound on the total size of the note column, regardless of compression codec.
NOTE_BYTES = 64 * ROWS

# Random costs between 0 and 1. Before rounding, no codec can compress them below six bytes each.
COSTS = [f"cost{i}" for i in range(10)]
COST_BYTES = 6 * len(COSTS) * ROWS
BUCKETED_SPEC = replace(SPEC, removed=["note"], bucketed=dict.fromkeys(COSTS, 5))


def create_visits_df(spark, start, end):
    return spark.range(start, end).selectExpr(
        "id AS change",
        "concat('v', id) AS visit",
        "floor(id / 2) AS person",
        "1 AS version",
        "sha2(string(id), 512) AS note",
    )


def with_cost_columns(df):
    return df.withColumns({name: F.rand(1000 * i) for i, name in enumerate(COSTS)})


@pytest.fixture
def job(spark, sandbox):
    input_table = sandbox.store("input", create_visits_df(spark, 0, ROWS))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield JobConfig(
            input_table, sandbox.name("output"), sandbox.name("mapping"), SPEC
        )


@pytest.fixture
def published(spark, job):
    return run_job(spark, job, rows_per_part=ROWS)


def test_erasure_shuffles_and_logs_only_erased_rows(spark, published):
    people_df = spark.range(5).toDF("person")
    metrics = measure_shuffle(
        spark, lambda: erase_people(published, people_df, SPEC.masked, FEED)
    )
    assert 0 < metrics.rows < ROWS / 10
    assert published.output().count() == ROWS - 10
    code_count = 10 + 5
    erased_count = 5
    version_count = 10
    assert (
        tables.read_table(spark, published.ledger_name).count()
        == code_count + erased_count + version_count
    )


@pytest.fixture
def many_values(spark):
    with settings(spark, {BROADCAST_BYTES.key: "10000"}):
        yield


def test_failed_write_avoids_full_row_shuffle_and_cleans_up_staging(
    spark, job, many_values
):
    def inject_write_failure(release):
        row_check = F.assert_true(F.col("row_id") != 7, "made-up failure").isNull()
        return release._replace(mapping=release.mapping.filter(row_check))

    def run_failing_job():
        with pytest.raises(Exception, match="made-up failure"):
            run_job(spark, job, guard=inject_write_failure)

    initial_dirs = get_staging_dirs(spark)
    assert 0 < measure_shuffle(spark, run_failing_job).bytes < NOTE_BYTES
    assert get_staging_dirs(spark) == initial_dirs
    assert spark.sql("SHOW TABLES LIKE 'cloakroom*'").isEmpty()


def test_append_reuses_existing_codes_without_shuffling_unrelated_codes(
    spark, published
):
    new_rows_df = create_visits_df(spark, 0, 10).withColumn(
        "change", F.col("change") + ROWS
    )
    metrics = measure_shuffle(
        spark, lambda: append_rows(published, new_rows_df, SPEC, "change")
    )
    assert 0 < metrics.rows < ROWS / 10
    output_df = published.output()
    assert_same_rows(
        output_df.filter(f"change >= {ROWS}").select(SPEC.masked),
        output_df.filter("change < 10").select(SPEC.masked),
    )


def test_restart_avoids_full_row_shuffle(spark, job, many_values):
    interrupted_job = prepare_job(spark, job)
    next(interrupted_job.switch_steps())
    assert 0 < measure_shuffle(spark, lambda: run_job(spark, job)).bytes < NOTE_BYTES
    output_df, mapping_df = interrupted_job.read()
    joined_df = output_df.join(mapping_df.filter("column_name = 'visit'"), "row_id")
    consistent_df = joined_df.filter(
        "original_value = concat('v', change) AND de_id_value = string(visit)"
    )
    assert consistent_df.count() == ROWS


def test_overwrite_shuffles_each_masked_cell_once(spark, job, published, many_values):
    tables.append_table(create_visits_df(spark, -2, 0), job.input_name)
    cell_count = len(SPEC.masked) * (ROWS + 2)
    assert (
        cell_count
        <= measure_shuffle(spark, lambda: run_job(spark, job)).rows
        < 1.05 * cell_count
    )
    assert (
        published.output().filter("person = (change + 2) div 2 + 1").count() == ROWS + 2
    )


def test_merge_does_not_shuffle_unchanged_rows(spark, published):
    changes_df = create_visits_df(spark, ROWS - 10, ROWS + 10).withColumn(
        "deleted", F.col("change") % 2 == 0
    )
    metrics = measure_shuffle(
        spark, lambda: merge_changes(published, changes_df, SPEC, FEED)
    )
    assert 0 < metrics.rows < ROWS / 10
    expected = [*range(ROWS - 10), *range(ROWS - 9, ROWS + 10, 2)]
    assert_same_rows(
        published.output().select("change"), [(change,) for change in expected]
    )


def test_restart_stages_rows_once_and_writes_in_row_id_order(spark, job, many_values):
    interrupted_job = prepare_job(spark, job)
    next(interrupted_job.switch_steps())
    stored_bytes = measure_shuffle(spark, lambda: run_job(spark, job)).stored_bytes
    assert 2 * NOTE_BYTES < stored_bytes < 3 * NOTE_BYTES
    row_ids_by_file = (
        interrupted_job.output()
        .groupBy(F.input_file_name())
        .agg(F.collect_list("row_id"))
        .collect()
    )
    assert [row_id for _, row_ids in sorted(row_ids_by_file) for row_id in row_ids] == [
        *range(1, ROWS + 1)
    ]


def test_overwrite_does_not_store_unrounded_values(spark, job, published, many_values):
    tables.write_table(
        with_cost_columns(create_visits_df(spark, 0, ROWS)), job.input_name
    )
    metrics = measure_shuffle(
        spark, lambda: run_job(spark, replace(job, spec=BUCKETED_SPEC))
    )
    assert 0 < metrics.stored_bytes < COST_BYTES
    assert published.output().filter(F.greatest(*COSTS) == 0).count() == ROWS


def test_merge_does_not_shuffle_or_store_unpublished_data(spark, sandbox, job):
    spec = replace(BUCKETED_SPEC, removed=["note", "change"])
    tables.write_table(
        with_cost_columns(create_visits_df(spark, 0, 10)), job.input_name
    )
    published = run_job(spark, replace(job, spec=spec), rows_per_part=ROWS)
    change_count, digests_per_row = 200, 100
    digest_array = F.expr(
        f"transform(sequence(1, {digests_per_row}), n -> sha2(concat(change, ':', n), 512))"
    )
    large_columns = {
        "note": F.array_join(digest_array, ""),
        "sender": F.array_join(digest_array, "-"),
    }
    # Each visit gets an upsert followed by a delete or another upsert at the same version.
    change_columns = {
        "visit": F.expr("concat('v', person)"),
        "deleted": F.col("change") % 4 == 1,
    }
    sandbox.store(
        "feed",
        with_cost_columns(create_visits_df(spark, 0, change_count)).withColumns(
            large_columns | change_columns
        ),
    )
    metrics = measure_shuffle(
        spark, lambda: merge_changes(published, sandbox.read("feed"), spec, FEED)
    )
    assert (
        0 < metrics.bytes + metrics.stored_bytes < 64 * digests_per_row * change_count
    )
    remaining_visits_df = (
        published.read()
        .mapping.filter("column_name = 'visit'")
        .select("original_value")
    )
    assert_same_rows(
        remaining_visits_df, [(f"v{i}",) for i in range(1, change_count // 2, 2)]
    )
    assert (
        published.output().filter("change IS NULL AND cost0 = 0").count()
        == change_count // 4
    )
