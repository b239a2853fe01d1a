"""Helpers for building small tables and comparing results."""

import datetime as dt
import math
import uuid
from collections import Counter, defaultdict
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import hypothesis
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.settings import BROADCAST_BYTES, GROUP_ROWS_PER_TASK, HOT_KEY_ROWS
from cloakroom.sources.tables import literal_table
from cloakroom.staging import get_shared_folder

NAN, INF = math.nan, math.inf

# Every example runs Spark jobs, so limit the example count and disable the deadline.
FEW_EXAMPLES = hypothesis.settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

SMALL_LIMITS = {
    BROADCAST_BYTES.key: "0",
    HOT_KEY_ROWS.key: "8",
    GROUP_ROWS_PER_TASK.key: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parametrize_jobs(*jobs):
    """Parametrize a test so that it receives the ``result`` of each job."""
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def inject_failure_once(module, name, call=1, after=False):
    """Patch a function to raise on one call, before or after it runs, to simulate a job crash."""
    original = getattr(module, name)
    call_counter = count(1)

    def failing_wrapper(*args):
        should_fail = next(call_counter) == call
        result = original(*args) if after or not should_fail else None
        if should_fail:
            raise OSError("made-up failure")
        return result

    return mock.patch.object(module, name, failing_wrapper)


def table(spark, schema, rows):
    return literal_table(spark, rows, schema)


def create_single_column_df(spark, data_type, values):
    """Return a DataFrame with the values in column ``v`` and a row index in column ``n``."""
    return table(spark, f"n int, v {data_type}", enumerate(values))


def collect_values(df, column_name="v"):
    return df.orderBy("n").toArrow()[column_name].to_pylist()


def collect_rows(result):
    """Return a DataFrame or Arrow table as tuples, with timezone-aware timestamps in UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle(spark, action):
    """Call ``action`` and return the shuffle write ``rows`` and ``bytes`` of its Spark jobs.

    ``stored_bytes`` is the number of bytes written to output files.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages first. They wrote nothing, so they are safe to omit.
    stage_ids = {
        sid for job in jobs for sid in job.stageIds if tracker.getStageInfo(sid)
    }
    stages = [status_store.lastStageAttempt(sid) for sid in stage_ids]
    return SimpleNamespace(
        rows=sum(stage.shuffleWriteRecords() for stage in stages),
        bytes=sum(stage.shuffleWriteBytes() for stage in stages),
        stored_bytes=sum(stage.outputBytes() for stage in stages),
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_input_dirs(df):
    return {path.split("/")[-2] for path in df.inputFiles()}


def get_table_names(sandbox):
    tables_df = sandbox.spark.sql(f"SHOW TABLES IN {sandbox.database}")
    return {row.tableName for row in tables_df.collect()}


def local_path(uri):
    return Path(urlparse(uri).path)


def get_staging_dirs(spark):
    root = local_path(get_shared_folder(spark))
    return set(root.glob("cloakroom-staging-*"))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Floats use a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(actual, expected, strict=True):
        if tuple(got) != tuple(want):
            assert tuple(got) == tuple(
                map(_approximately, want)
            ), f"{got} instead of {want}"


def assert_same_table(df, expected):
    """Assert that a DataFrame and an Arrow table have the same column names, types and rows."""
    actual = df.toArrow()
    assert_same_columns(actual, expected)
    assert_same_rows(actual, expected)


def assert_same_columns(actual, expected):
    got, want = (list(map(_name_and_type, side.schema)) for side in (actual, expected))
    assert got == want, f"{got} instead of {want}"


def assert_numbered(ids):
    assert sorted(ids) == list(range(1, len(ids) + 1)), "the numbers are not 1..N"


def assert_release(df, unshifted, shifted_columns=(), max_shift_days=0):
    """Assert that a release with random row IDs and date offsets matches its unshifted rows."""
    assert df.dtypes[0] == ("row_id", "bigint")
    actual = df.toArrow()
    assert_numbered(actual["row_id"].to_pylist())
    assert_shifted(
        actual.drop_columns("row_id"), unshifted, shifted_columns, max_shift_days
    )


def assert_shifted(actual, unshifted, shifted_columns, max_shift_days):
    """Assert that rows match except for one whole-day offset applied to each row's dates."""
    assert_same_columns(actual, unshifted)
    after = _group_dates_by_shift_invariants(actual, shifted_columns)
    before = _group_dates_by_shift_invariants(unshifted, shifted_columns)
    assert Counter({k: len(v) for k, v in after.items()}) == Counter(
        {k: len(v) for k, v in before.items()}
    ), "the rows differ in more than their offsets"
    offsets = [
        (new - old) / dt.timedelta(days=1)
        for key in before
        for new, old in zip(sorted(after[key]), sorted(before[key]), strict=True)
    ]
    assert all(
        days.is_integer() and abs(days) <= max_shift_days for days in offsets
    ), "a date moved too far"
    if max_shift_days and len(offsets) >= 50:
        assert min(offsets) < 0 < max(offsets), "the dates did not move at random"


def _group_dates_by_shift_invariants(arrow_table, shifted_columns):
    """Group each row's first non-null shifted date by its unshifted values and date intervals."""
    indices = [arrow_table.column_names.index(name) for name in shifted_columns]
    groups = defaultdict(list)
    for row in collect_rows(arrow_table):
        timestamps = [
            row[i] and dt.datetime.fromisoformat(str(row[i])) for i in indices
        ]
        first_ts = next(filter(None, timestamps), dt.datetime.min)
        unshifted_values = [value for i, value in enumerate(row) if i not in indices]
        groups[
            repr((unshifted_values, [ts and ts - first_ts for ts in timestamps]))
        ].append(first_ts)
    return groups


def _name_and_type(field):
    if pa.types.is_timestamp(field.type):
        return field.name, "instant" if field.type.tz else "wall clock"
    return field.name, "nested" if pa.types.is_nested(field.type) else str(field.type)


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _approximately(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
    return value
