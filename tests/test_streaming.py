"""Tests for streaming jobs with late data, duplicate rows and failures during a micro-batch."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from cloakroom import DeidSpec
from cloakroom.custody.feed import ChangeFeed
from cloakroom.sources.csv_files import read_lines
from cloakroom.streaming import batches
from cloakroom.streaming.batches import StreamRun
from cloakroom.streaming.classes import KAnonymityFilter, report_exposure
from cloakroom.streaming.codes import (
    DICTIONARY_SCHEMA,
    find_candidate_entries,
    mask_with_incremental_codes,
    mask_with_known_codes,
    store_dictionary,
)
from cloakroom.streaming.row_rules import (
    publish_deduplicated_stream,
    publish_csv_exports,
)
from cloakroom.streaming.upserts import upsert_change_feed
from tests.support import (
    assert_same_rows,
    inject_failure_once,
    local_path,
    get_staging_dirs,
    table,
)


class StreamSource:
    def __init__(self, sandbox, schema):
        self.sandbox = sandbox
        self.spark = sandbox.spark
        self.schema = schema
        self.run = StreamRun(sandbox.folder("checkpoint"))
        reader = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(sandbox.folder("landing"))

    def names(self, *table_names):
        return {name: self.sandbox.name(name) for name in table_names}

    def land(self, rows):
        landing_dir = self.sandbox.folder("landing")
        table(self.spark, self.schema, rows).coalesce(1).write.mode("append").parquet(
            landing_dir
        )

    def deliver(self, rows, start_query, stop_after_write=None):
        self.land(rows)
        process_available_data(self.spark, start_query, stop_after_write)


def process_available_data(spark, start_query, stop_after_write=None):
    """Run a query on available data, optionally failing after the given write and restarting."""
    initial_dirs = get_staging_dirs(spark)
    if stop_after_write:
        failure = inject_failure_once(
            batches, "replace_partitions", call=stop_after_write, after=True
        )
        with failure, pytest.raises(StreamingQueryException, match="made-up"):
            start_query().awaitTermination()
    start_query().awaitTermination()
    assert get_staging_dirs(spark) == initial_dirs


def test_deduplicates_rows_across_restarts(sandbox):
    source = StreamSource(sandbox, "id int, day date")
    spec = DeidSpec(shifted=["day"], shift_range=(2, 2))

    def start_query():
        return publish_deduplicated_stream(
            source.stream, spec, "id", 1, sandbox.name("output"), source.run
        )

    source.deliver([(1, date(2024, 1, 1)), (1, date(2024, 1, 1))], start_query)
    source.deliver([(2, None), (1, date(2024, 1, 1))], start_query)
    assert_same_rows(sandbox.read("output"), [(1, date(2024, 1, 3)), (2, None)])


def test_csv_exports_are_processed_exactly_once(spark, sandbox, tmp_path):
    schema = StructType().add("id", "long").add("age", "long")
    spec = DeidSpec(removed=["id"], bucketed={"age": 5})
    run = StreamRun(sandbox.folder("checkpoint"))

    def start_query():
        lines_df = read_lines(spark.readStream, str(tmp_path))
        output_table = sandbox.name("output")
        quarantine_table = sandbox.name("bad")
        return publish_csv_exports(
            lines_df, schema, spec, output_table, quarantine_table, run
        )

    (tmp_path / "a.csv").write_text("id,age\n1,12\n1,12\nx,1\n")
    process_available_data(spark, start_query)
    (tmp_path / "b.csv").write_text("age,id\n18,2\n")
    process_available_data(spark, start_query, stop_after_write=2)
    assert_same_rows(
        sandbox.read("output"),
        [("a.csv", None, 10.0, 0)] * 2 + [("b.csv", None, 20.0, 1)],
    )
    assert_same_rows(sandbox.read("bad"), [("a.csv", "x,1", 0)])


def test_rows_without_known_code_are_held_with_original_values(spark, sandbox):
    source = StreamSource(sandbox, "id int, person int")
    entries = [("person", 1, "50"), ("x", 2, "60")]
    store_dictionary(
        table(spark, DICTIONARY_SCHEMA, entries), sandbox.name("dictionary")
    )
    table_names = source.names("dictionary", "output", "held")

    def start_query():
        return mask_with_known_codes(
            source.stream, DeidSpec(["person"]), "id", **table_names, run=source.run
        )

    source.deliver([(1, 50), (2, 60)], start_query, stop_after_write=1)
    source.deliver(
        [(1, 50), (2, 60), (3, None), (4, 50)], start_query, stop_after_write=2
    )
    assert_same_rows(sandbox.read("output").drop("batch_id"), [(1, 1), (4, 1)])
    assert_same_rows(sandbox.read("held").drop("batch_id"), [(2, 60), (3, None)])


def test_codes_are_stable_when_batch_fails_after_dictionary_write(sandbox):
    source = StreamSource(sandbox, "id int, person int")
    table_names = source.names("dictionary", "output")

    def start_query():
        return mask_with_incremental_codes(
            source.stream, DeidSpec(["person"]), **table_names, run=source.run
        )

    source.deliver([(1, 70), (2, 50)], start_query)
    source.deliver(
        [(3, 70), (4, 10), (5, None), (5, None)], start_query, stop_after_write=1
    )
    assert_same_rows(
        sandbox.read("output").drop("batch_id"),
        [(1, 2), (2, 1), (3, 2), (4, 4), (5, 3), (5, 3)],
    )
    assert_same_rows(
        sandbox.read("dictionary").select("code", "original_value"),
        [(1, "50"), (2, "70"), (3, None), (4, "10")],
    )


def test_late_stale_version_does_not_revert_update_or_delete(sandbox):
    source = StreamSource(
        sandbox, "change int, visit string, version int, deleted boolean"
    )
    change_feed = ChangeFeed(
        key="visit", version="version", sequence="change", deleted="deleted"
    )
    table_names = source.names("dictionary", "state", "output")

    def start_query():
        return upsert_change_feed(
            source.stream,
            DeidSpec(["visit"]),
            change_feed,
            **table_names,
            run=source.run,
            codes_per_shard=2
        )

    source.deliver(
        [(sequence, visit, 5, False) for sequence, visit in enumerate("abcd", 1)],
        start_query,
    )
    original_file = (
        sandbox.read("output").filter("visit = 4").select("_metadata.file_path").first()
    )
    newer_changes = [(5, "a", 6, True), (6, "b", 5, False), (7, None, 9, False)]
    source.deliver(newer_changes, start_query, stop_after_write=2)
    source.deliver(
        [(8, "a", 5, False), (9, "b", None, True), (1, "a", 5, False)], start_query
    )
    output_df = sandbox.read("output")
    assert_same_rows(output_df.drop("shard"), [(6, 2), (3, 3), (4, 4)])
    assert (
        output_df.filter("visit = 4").select("_metadata.file_path").first()
        == original_file
    )


def test_rows_are_held_until_equivalence_class_has_k_distinct_people(spark, sandbox):
    source = StreamSource(sandbox, "id int, ward string, person int")
    anonymity_filter = KAnonymityFilter(
        ["ward"], "person", k=2, **source.names("output", "held", "opened")
    )

    def start_query():
        return anonymity_filter.start(source.stream, source.run)

    def collect_ids(df):
        return sorted(row.id for row in df.collect())

    source.deliver(
        [(1, None, 7), (2, None, 7), (3, None, None), (4, "b", 7)], start_query
    )
    assert (
        collect_ids(sandbox.read("output")),
        collect_ids(anonymity_filter.waiting(spark)),
    ) == ([], [1, 2, 3, 4])
    source.deliver([(5, None, 8), (6, "b", 7)], start_query, stop_after_write=3)
    source.deliver([(7, None, None)], start_query)
    assert (
        collect_ids(sandbox.read("output")),
        collect_ids(anonymity_filter.waiting(spark)),
    ) == ([1, 2, 3, 5, 7], [4, 6])
    assert "person" not in sandbox.read("output").columns


def test_superseded_changes_are_pruned_from_state_table(sandbox):
    source = StreamSource(
        sandbox, "change int, visit string, version int, deleted boolean"
    )
    change_feed = ChangeFeed(
        key="visit", version="version", sequence="change", deleted="deleted"
    )
    for version in range(10):
        source.land([(version, "a", version, False)])
    table_names = source.names("dictionary", "state", "output")
    spec = DeidSpec(["visit"])
    upsert_change_feed(
        source.stream, spec, change_feed, **table_names, run=source.run
    ).awaitTermination()
    assert_same_rows(
        sandbox.read("state").select("batch_id", "change"), [(8, 8), (9, 9)]
    )
    assert_same_rows(sandbox.read("output").drop("shard"), [(9, 1)])


def test_released_rows_are_pruned_from_held_table(spark, sandbox):
    source = StreamSource(sandbox, "ward int, person int")
    for ward in range(10):
        source.land([(ward, 7), (ward - 1, 8)] if ward else [(ward, 7)])
    anonymity_filter = KAnonymityFilter(
        ["ward"], "person", k=2, **source.names("output", "held", "opened")
    )
    anonymity_filter.start(source.stream, source.run).awaitTermination()
    assert_same_rows(sandbox.read("held"), [(8, 7, 8), (9, 7, 9)])

    source.deliver([(9, 8)], lambda: anonymity_filter.start(source.stream, source.run))
    assert (
        sandbox.read("output").count(),
        anonymity_filter.waiting(spark).count(),
    ) == (20, 0)


def test_dictionary_lookup_reads_only_matching_buckets(spark, sandbox):
    entries = [("v", code, str(-float(code - 1))) for code in range(1, 200)]
    store_dictionary(
        table(spark, DICTIONARY_SCHEMA, entries), sandbox.name("dictionary")
    )
    dictionary_df = sandbox.read("dictionary")
    [required_file] = (
        dictionary_df.filter("code = 1").select("_metadata.file_path").first()
    )
    for path in set(map(local_path, dictionary_df.inputFiles())) - {
        local_path(required_file)
    }:
        path.write_text("made unreadable for the test")
    batch_df = table(spark, "v double", [[0.0]])
    assert_same_rows(
        find_candidate_entries(batch_df, ["v"], dictionary_df), [("v", 1, "-0.0")]
    )


def test_late_row_updates_exposure_report_for_its_week(sandbox):
    source = StreamSource(sandbox, "week int, site int, age int, person int")
    column_roles = {
        "period": "week",
        "group": "site",
        "telling": ["age"],
        "person": "person",
    }

    def start_query():
        table_names = source.names("tallies", "report")
        return report_exposure(
            source.stream, **column_roles, **table_names, run=source.run
        )

    source.deliver(
        [(1, None, 40, 7), (1, None, 40, 7), (1, None, None, None), (2, 3, 40, 7)],
        start_query,
    )
    source.deliver([(1, None, 40, 8)], start_query, stop_after_write=1)
    assert_same_rows(
        sandbox.read("report").select(
            "week", "site", "row_count", "class_count", "exposed_rows"
        ),
        [(1, None, 4, 2, 1), (2, 3, 1, 1, 1)],
    )


def test_new_checkpoint_cannot_overwrite_batches_from_previous_checkpoint(sandbox):
    source = StreamSource(sandbox, "id int, person int")
    table_names = source.names("dictionary", "output")

    def start_query(run=source.run):
        return mask_with_incremental_codes(
            source.stream, DeidSpec(["person"]), **table_names, run=run
        )

    source.deliver([(1, 70)], start_query)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        source.deliver(
            [(2, 50)], lambda: start_query(StreamRun(sandbox.folder("fresh")))
        )
    assert_same_rows(
        sandbox.read("dictionary").drop("bucket"), [("person", 1, "70", 0)]
    )
