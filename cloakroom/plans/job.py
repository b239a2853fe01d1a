"""End-to-end job: validate a config, de-identify its input table and write the results."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.errors import DeidConfigError, Fault
from cloakroom.functions.draws import Seed
from cloakroom.functions.names import column
from cloakroom.plans.config import JobConfig, read_config
from cloakroom.plans.published import PublishedRelease
from cloakroom.plans.release import Release, deidentify, is_numbered_in_read_order
from cloakroom.settings import sortable_splits
from cloakroom.sources import tables
from cloakroom.staging import staging_scope

Guard = Callable[[Release], Release]


def deidentify_table(
    spark: SparkSession,
    config_table: str,
    order_by: Sequence[str] | None = None,
    seed: Seed | None = None,
    rows_per_part: int | None = None,
    guard: Guard | None = None,
) -> PublishedRelease:
    """Run the job defined by a one-row config table.

    Creates or replaces the output table and, if any column is masked, the mapping table. An
    invalid config raises ``DeidConfigError`` before any input row is read or any table is modified,
    and a failed write leaves the previous release intact. See ``deidentify`` for ``order_by`` and
    ``seed``, and ``prepare_job`` for the other options.
    """
    return run_job(
        spark, load_job(spark, config_table), order_by, seed, (), rows_per_part, guard
    )


def load_job(spark: SparkSession, config_table: str) -> JobConfig:
    """Read a config table and check that it is distinct from the tables its job uses."""
    job = read_config(spark, config_table)
    _require_distinct_tables(spark, [config_table, *_get_job_tables(spark, job)])
    return job


def run_job(
    spark: SparkSession,
    job: JobConfig,
    order_by: Sequence[str] | None = None,
    seed: Seed | None = None,
    within: Sequence[str] = (),
    rows_per_part: int | None = None,
    guard: Guard | None = None,
) -> PublishedRelease:
    """Write draft tables with ``prepare_job``, then swap them in for the published tables."""
    published = prepare_job(spark, job, order_by, seed, within, rows_per_part, guard)
    published.switch()
    return published


def prepare_job(
    spark: SparkSession,
    job: JobConfig,
    order_by: Sequence[str] | None = None,
    seed: Seed | None = None,
    within: Sequence[str] = (),
    rows_per_part: int | None = None,
    guard: Guard | None = None,
) -> PublishedRelease:
    """Write a job's output and mapping as draft tables, leaving the published tables unchanged.

    Staged source data is deleted on both success and failure, so a job killed during the
    subsequent table swap leaves no temporary copy of the original values.

    Args:
        within: Columns to partition both tables by, one partition per release; see ``deidentify``.
        rows_per_part: Partitions both tables by row id range, for a release that will be updated.
        guard: Callback that can add row-level assertions to both tables, evaluated on write.
    """
    source_df = _normalize_partition_values(load_validated_input(spark, job), within)
    published = PublishedRelease(spark, job.output_name, job.mapping_name, within)
    with staging_scope(), sortable_splits(spark):
        release = deidentify(
            source_df, job.spec, order_by, seed, within, read_once=True
        )
        in_order = guard is None and is_numbered_in_read_order(order_by, seed, within)
        published.write_drafts(
            guard(release) if guard else release, rows_per_part, in_order
        )
    return published


def load_validated_input(spark: SparkSession, job: JobConfig) -> DataFrame:
    """Validate a job against the catalog and return its input without reading any rows."""
    _require_distinct_tables(spark, _get_job_tables(spark, job))
    if not tables.table_exists(spark, job.input_name):
        raise DeidConfigError(
            Fault.INPUT_NOT_FOUND, f"there is no table {job.input_name!r}"
        )
    source_df = tables.read_table(spark, job.input_name)
    job.spec.check(source_df.schema)
    for name in (
        [job.output_name, job.mapping_name] if job.spec.masked else [job.output_name]
    ):
        if not tables.database_exists(spark, name):
            raise DeidConfigError(
                Fault.DATABASE_NOT_FOUND, f"there is no database for {name!r}"
            )
    return source_df


def _get_job_tables(spark: SparkSession, job: JobConfig) -> list[str]:
    ledger_name = PublishedRelease(spark, job.output_name, job.mapping_name).ledger_name
    return [job.input_name, job.output_name, job.mapping_name, ledger_name]


def _normalize_partition_values(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Convert empty strings in partition columns to null.

    Spark writes both to the same partition, so they must form one release to keep ids unique.
    """
    string_cols = [
        name
        for name, data_type in df.dtypes
        if name in within and data_type == "string"
    ]
    return df.withColumns(
        {name: F.nullif(column(name), F.lit("")) for name in string_cols}
    )


def _require_distinct_tables(spark: SparkSession, table_names: Sequence[str]) -> None:
    canonical_names = [tables.canonical_name(spark, name) for name in table_names]
    for name in canonical_names:
        if canonical_names.count(name) > 1:
            raise DeidConfigError(
                Fault.TABLE_CLASH, f"two table names stand for {name}"
            )
