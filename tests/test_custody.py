"""Tests for audits, incremental updates, erasure and failure recovery on a published release."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cloakroom import DeidSpec, IncompleteReleaseError, JobConfig, Release, run_job
from cloakroom.custody.audit import audit_release
from cloakroom.custody.codes import compact_mapping, build_crosswalk
from cloakroom.custody.erasure import erase_people
from cloakroom.custody.feed import ChangeFeed
from cloakroom.custody.increments import append_rows, merge_changes
from cloakroom.custody.tracing import restore_originals
from cloakroom.sources import tables
from tests.support import (
    assert_same_rows,
    inject_failure_once,
    get_input_dirs,
    local_path,
    collect_rows,
    table,
)

VISITS_SCHEMA = "change int, visit string, person int, version int"
MAPPING = "row_id long, column_name string, original_value string, de_id_value string"
SPEC = DeidSpec(masked=["visit", "person"])
FEED = ChangeFeed(key="visit", version="version", sequence="change", deleted="deleted")
INITIAL_ROWS = [(1, "b", 20, 5), (2, "b", 20, 3), (3, "d", 10, None), (4, "f", 30, 5)]


def publish(sandbox, df, spec=SPEC, **options):
    input_table = sandbox.store("input", df)
    job_config = JobConfig(
        input_table, sandbox.name("output"), sandbox.name("mapping"), spec
    )
    return run_job(sandbox.spark, job_config, order_by=["change"], **options)


@pytest.fixture
def published(spark, sandbox):
    return publish(sandbox, table(spark, VISITS_SCHEMA, INITIAL_ROWS), rows_per_part=3)


def reidentify_release(published):
    """Assert that the release passes its audit and return its rows with original values restored."""
    release = published.read()
    assert audit_release(release, SPEC.masked).isEmpty()
    return collect_rows(
        restore_originals(
            release, table(published.spark, VISITS_SCHEMA, []).schema, SPEC.masked
        )
    )


def create_people_df(spark, *person_ids):
    return table(spark, "person int", [[person_id] for person_id in person_ids])


def test_audit_reports_all_findings_per_cell(spark):
    output_rows = [(1, 1), (2, 1), (3, 1), (5, 1), (6, None), (7, 1)]
    output_df = table(spark, "row_id long, a long", output_rows)
    cells = [
        (1, "1"),
        (3, "1"),
        (3, "2"),
        (4, "1"),
        (4, "1"),
        (5, None),
        (6, "1"),
        (7, "01"),
    ]
    mapping_df = table(
        spark, MAPPING, [(row_id, "a", "x", code) for row_id, code in cells]
    )
    assert_same_rows(
        audit_release(Release(output_df, mapping_df), ["a"]).drop("column_name"),
        [
            *[(2, "missing"), (3, "repeated"), (4, "orphan"), (4, "repeated")],
            *[(row_id, "code_differs") for row_id in (3, 5, 6, 7)],
        ],
    )


def test_crosswalk_matching_is_null_safe(spark):
    def create_mapping_df(*values):
        return table(
            spark, MAPPING, [(n, "a", v, str(n)) for n, v in enumerate(values, 1)] * 2
        )

    assert_same_rows(
        build_crosswalk(
            create_mapping_df(None, "b", "c"), create_mapping_df(None, "c", "d")
        ).drop("column_name"),
        [
            (1, 1, "same"),
            (2, None, "dropped"),
            (3, 2, "renumbered"),
            (None, 3, "added"),
        ],
    )


def test_append_rows_is_idempotent(spark, published):
    batch_df = table(
        spark,
        VISITS_SCHEMA,
        [(9, "a", 20, 1), (8, "d", None, 1), (9, "a", 20, 1), INITIAL_ROWS[0]],
    )
    assert [append_rows(published, batch_df, SPEC, "change") for _ in range(2)] == [
        2,
        0,
    ]
    assert_same_rows(
        published.output().filter("row_id > 4"), [(5, 8, 2, 4, 1), (6, 9, 4, 2, 1)]
    )
    assert len(reidentify_release(published)) == 6


def test_interrupted_commit_is_completed_on_retry(spark, published):
    batch_df = table(spark, VISITS_SCHEMA, [(5, "a", 40, 1)])
    with inject_failure_once(tables, "add_partitions", call=3), pytest.raises(
        OSError, match="made-up"
    ):
        append_rows(published, batch_df, SPEC, "change")
    with pytest.raises(IncompleteReleaseError):
        published.read()

    assert append_rows(published, batch_df, SPEC, "change") == 0
    assert_same_rows(
        reidentify_release(published),
        [(row[0], *row) for row in [*INITIAL_ROWS, (5, "a", 40, 1)]],
    )


def test_erasure_blocks_reingestion_and_purges_identifiers(spark, sandbox, published):
    batch_df = table(spark, VISITS_SCHEMA, [(5, "their visit", 987654321, 1)])
    append_rows(published, batch_df, SPEC, "change")
    assert erase_people(published, create_people_df(spark, 987654321), SPEC.masked) == 1
    next_batch_df = table(spark, VISITS_SCHEMA, [(6, "another", 987654321, 1)])
    assert append_rows(published, batch_df.union(next_batch_df), SPEC, "change") == 0
    for path in local_path(sandbox.folder("tables")).rglob("*.parquet"):
        contents = str(pq.ParquetFile(path).read().to_pylist())
        assert "987654321" not in contents and "their visit" not in contents


def test_erased_codes_and_row_ids_are_not_reused(spark, published):
    erased_counts = [
        erase_people(published, create_people_df(spark, 30, 99, None), SPEC.masked)
        for _ in range(2)
    ]
    assert erased_counts == [1, 0]
    assert published.read().mapping.filter("original_value IN ('30', 'f')").isEmpty()
    append_rows(
        published, table(spark, VISITS_SCHEMA, [(5, "g", 40, 1)]), SPEC, "change"
    )
    assert_same_rows(published.output().filter("row_id > 3"), [(5, 5, 4, 4, 1)])


def test_erasure_preserves_same_row_ids_in_other_releases(spark, sandbox):
    published = publish(
        sandbox, table(spark, VISITS_SCHEMA, INITIAL_ROWS), within=["version"]
    )
    assert erase_people(published, create_people_df(spark, 10), SPEC.masked) == 1
    assert_same_rows(
        reidentify_release(published),
        [(1, *INITIAL_ROWS[0]), (1, *INITIAL_ROWS[1]), (2, *INITIAL_ROWS[3])],
    )
    assert get_input_dirs(published.output()) == {"version=3", "version=5"}
    with pytest.raises(ValueError, match="pick one release"):
        compact_mapping(published.read().mapping)


def test_failed_erasure_leaves_release_unchanged(spark, sandbox, published):
    with inject_failure_once(tables, "table_location", call=3), pytest.raises(OSError):
        erase_people(published, create_people_df(spark, 20, 30), SPEC.masked)
    assert_same_rows(
        reidentify_release(published), [(row[0], *row) for row in INITIAL_ROWS]
    )
    assert not list(local_path(sandbox.folder("tables")).rglob("cloakroom-edition-*"))


def test_delete_retains_tombstone_codes_and_unaffected_files(spark, sandbox):
    def merge_and_list_files(*changes):
        merge_changes(
            published,
            table(spark, f"{VISITS_SCHEMA}, deleted boolean", changes),
            SPEC,
            FEED,
        )
        return set(local_path(sandbox.folder("tables")).rglob("*.parquet"))

    published = publish(
        sandbox, table(spark, VISITS_SCHEMA, INITIAL_ROWS), rows_per_part=2
    )
    first_partition_files = set(
        local_path(sandbox.folder("tables")).rglob("release_part=0/*/*.parquet")
    )
    files_after_delete = merge_and_list_files((10, "f", 30, 6, True))
    assert first_partition_files and first_partition_files < files_after_delete
    assert (
        merge_and_list_files((10, "f", 30, 6, True))
        == merge_and_list_files((11, "f", 30, 2, False))
        == files_after_delete
    )
    assert len(reidentify_release(published)) == 3

    merge_and_list_files((12, "f", 30, 7, False))
    assert_same_rows(published.output().filter("row_id > 3"), [(5, 12, 3, 3, 7)])


def test_merge_ignores_stale_changes_and_is_idempotent(spark, published, any_limits):
    changes_df = table(
        spark,
        f"{VISITS_SCHEMA}, deleted boolean",
        [
            (10, "b", 25, 5, False),
            (11, "b", 26, 4, False),
            (12, "d", 10, None, True),
            (13, "f", 30, None, True),
            (14, "a", 10, 1, True),
            (15, "a", 15, 1, False),
            (16, None, 10, 9, False),
        ],
    )
    outputs = []
    for _ in range(2):
        merge_changes(published, changes_df, SPEC, FEED)
        outputs.append(collect_rows(published.output()))
        expected = [(1, 10, "b", 25, 5), (4, 4, "f", 30, 5), (5, 15, "a", 15, 1)]
        assert_same_rows(reidentify_release(published), expected)
    assert_same_rows(*outputs)


def test_upserted_row_keeps_its_date_offset(spark, sandbox):
    spec = DeidSpec(masked=["visit"], shifted=["day"], shift_range=(-500, 500))
    visits_df = table(spark, VISITS_SCHEMA, INITIAL_ROWS[2:]).withColumn(
        "day", F.lit(date(2024, 1, 1))
    )
    published = publish(sandbox, visits_df, spec, seed=1)
    rows_before = collect_rows(published.output())
    changes_df = visits_df.withColumn("deleted", F.lit(False))
    with pytest.raises(ValueError, match="seed"):
        merge_changes(published, changes_df, spec, FEED)
    merge_changes(published, changes_df, spec, FEED, seed=1)
    assert_same_rows(published.output(), rows_before)
