"""Shared table definitions, de-identification rules and helpers for the hospital jobs."""

import os
from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from cloakroom.custody.feed import ChangeFeed
from cloakroom.functions.draws import Seed
from cloakroom.functions.names import ROW_ID
from cloakroom.operators.numbering import add_row_id
from cloakroom.operators.rules import draw_day_offset
from cloakroom.plans.config import JobConfig
from cloakroom.plans.job import deidentify_table
from cloakroom.plans.published import PublishedRelease
from cloakroom.plans.release import Release, deidentify
from cloakroom.plans.spec import DeidSpec
from cloakroom.sources.sandbox import Sandbox
from cloakroom.sources.tables import write_mapping
from cloakroom.staging import staging_scope

# Default for jobs that take a seed. This value is public, so use a secret seed in production.
EXAMPLE_SEED = 42

# Minimum number of people or rows in a published equivalence class or count.
MIN_CLASS_SIZE = 5

# Ages outside this range are placeholders for an unknown age.
VALID_AGE_RANGE = (0, 110)

SHIFT_DAYS = 15
SHIFT_RANGE = (-SHIFT_DAYS, SHIFT_DAYS)
IDENTIFIERS = ("patient_id", "encounter_id")
STAY_DATES = ("admission_date", "discharge_date")
LAB_TIMES = ("order_date", "collected_at", "reported_local")
AGE_BUCKETS = {"age": 5}
BUCKETS = {"age": 5, "cost_encounter": 1000}

STANDARD_RULES = DeidSpec(
    masked=IDENTIFIERS,
    shifted=STAY_DATES,
    shift_range=SHIFT_RANGE,
    removed=("race",),
    bucketed=BUCKETS,
)
UNSHIFTED_RULES = replace(STANDARD_RULES, shifted=(), shift_range=(0, 0))
MASK_ONLY_RULES = DeidSpec(masked=IDENTIFIERS)
LAB_RULES = DeidSpec(
    masked=("encounter_id", "patient_id", "specimen_tag"),
    shifted=LAB_TIMES,
    shift_range=SHIFT_RANGE,
    removed=("remarks",),
    bucketed={"result_value": 5},
)

ENCOUNTER_SCHEMA = (
    StructType()
    .add("patient_id", LongType())
    .add("encounter_id", StringType())
    .add("facility", LongType())
    .add("admission_date", DateType())
    .add("discharge_date", DateType())
    .add("last_updated_date", DateType())
    .add("drg", LongType())
    .add("race", StringType())
    .add("age", LongType())
    .add("cost_encounter", DoubleType())
)
ENCOUNTER_FEED = ChangeFeed(
    key="encounter_id",
    version="last_updated_date",
    sequence="update_id",
    deleted="is_deleted",
)

# Tables that a submitted config can reference as its input, as ``raw.<name>``.
RAW_TABLES = ("encounters", "patients", "lab_results", "claims", "facilities")


def table_path(data_dir: str, table: str) -> str:
    """Return a table's Parquet path, resolving relative paths against the working directory."""
    base_dir = data_dir if urlparse(data_dir).scheme else os.path.abspath(data_dir)
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def load_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {f"raw.{table}": load_table(spark, data_dir, table) for table in RAW_TABLES}


def load_encounters_with_offsets(
    spark: SparkSession, data_dir: str, columns: Sequence[str], seed: Seed
) -> DataFrame:
    """Return raw ``columns`` with the ``row_id`` and ``offset_days`` of a deterministic run."""
    encounters = load_table(spark, data_dir, "encounters")
    with_row_ids = add_row_id(encounters, order_by=encounters.columns, keep=columns)
    return draw_day_offset(with_row_ids, *SHIFT_RANGE, seed)


def store_config(sandbox: Sandbox, input_name: str, spec: DeidSpec) -> str:
    """Write a single-row config table that targets the sandbox and return the table name."""
    job = JobConfig(input_name, sandbox.name("output"), sandbox.name("mapping"), spec)
    return sandbox.store("config", job.to_table(sandbox.spark))


def publish(
    spark: SparkSession,
    data_dir: str,
    table: str,
    spec: DeidSpec,
    order_by: Sequence[str] | None = None,
    seed: Seed | None = None,
    rows_per_part: int | None = None,
) -> PublishedRelease:
    """Register a table in a new sandbox, write its config and run the de-identification job."""
    sandbox = Sandbox(spark)
    config_table = store_config(
        sandbox, sandbox.attach(table, table_path(data_dir, table)), spec
    )
    return deidentify_table(spark, config_table, order_by, seed, rows_per_part)


def publish_mapping(df: DataFrame, masked_cols: Sequence[str]) -> DataFrame:
    """Write only the mapping table of a release, then read it back and return it."""
    sandbox = Sandbox(df.sparkSession)
    with staging_scope():
        release = deidentify(df.select(*masked_cols), DeidSpec(masked=masked_cols))
        write_mapping(release.mapping, sandbox.name("mapping"))
    return sandbox.read("mapping")


def join_original_values(release: Release, *extra_cols: str) -> DataFrame:
    """Return each released encounter's row ID, masked IDs, original IDs and ``extra_cols``."""
    originals = (
        release.mapping.groupBy(ROW_ID)
        .pivot("column_name", list(IDENTIFIERS))
        .agg(F.max("original_value"))
        .toDF(ROW_ID, "patient_original", "encounter_original")
    )
    return release.output.join(originals, ROW_ID).select(
        ROW_ID,
        F.col("patient_id").alias("patient_code"),
        F.col("encounter_id").alias("encounter_code"),
        "patient_original",
        "encounter_original",
        *extra_cols,
    )
