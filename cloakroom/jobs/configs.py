"""Validate and run the configs submitted by study teams."""

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cloakroom.errors import DeidConfigError, Fault
from cloakroom.jobs.hospital import RAW_TABLES, load_table, load_raw_tables, table_path
from cloakroom.plans.batch import run_configs
from cloakroom.plans.config import JobConfig
from cloakroom.plans.review import review_columns, review_values
from cloakroom.sources.sandbox import Sandbox
from cloakroom.sources.tables import canonical_name


def validate_config_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply default table names to each config and report the first error in its values.

    Submitters get feedback without needing table access. Returns one row per config, with its
    target table names and an ``error_code``, which is OK if the values are valid.
    """
    return review_values(load_table(spark, data_dir, "deid_configs"), "config_name")


def validate_config_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each config against its input schema and list its pass-through columns.

    Returns one row per config, rule and column, with a ``verdict``. Review rows with the rule
    ``none`` carefully: omitting a column is not an error, and it is published unchanged.
    """
    schemas = {
        name: table.schema for name, table in load_raw_tables(spark, data_dir).items()
    }
    configs = load_table(spark, data_dir, "deid_configs")
    return review_columns(configs, "config_name", schemas).drop("input_name")


def run_all_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each config, writing to separate sandbox tables, and report the results.

    An invalid config is ``rejected`` without blocking the others. For each ``written`` config, the
    output row, mapping row and code counts are computed from the stored tables.
    """
    sandbox = Sandbox(spark)
    input_tables = {
        f"raw.{name}": sandbox.attach(name, table_path(data_dir, name))
        for name in RAW_TABLES
    }
    job_counter = count(1)

    def redirect_to_sandbox(job: JobConfig) -> JobConfig:
        input_name = input_tables.get(canonical_name(spark, job.input_name))
        if input_name is None:
            raise DeidConfigError(
                Fault.INPUT_NOT_FOUND, f"there is no table {job.input_name!r}"
            )
        job_number = next(job_counter)
        return replace(
            job,
            input_name=input_name,
            output_name=sandbox.name(f"output_{job_number}"),
            mapping_name=sandbox.name(f"mapping_{job_number}"),
        )

    report = run_configs(
        load_table(spark, data_dir, "deid_configs"), "config_name", redirect_to_sandbox
    )
    return report.drop("error_code")
