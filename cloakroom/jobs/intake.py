"""Jobs that ingest encounter CSV exports into typed and de-identified tables."""

from pyspark.sql import DataFrame, SparkSession

from cloakroom.jobs.hospital import (
    ENCOUNTER_SCHEMA,
    STANDARD_RULES,
    load_table,
    store_config,
)
from cloakroom.plans.job import deidentify_table
from cloakroom.sources.csv_files import load_exports, read_lines, write_files
from cloakroom.sources.csv_lines import check_files, infer_column_types
from cloakroom.sources.sandbox import Sandbox
from cloakroom.sources.tables import read_table
from cloakroom.staging import staging_scope


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file, reporting whether it would load cleanly and its first invalid line.

    This lets the sender fix a file before ingestion. Empty lines are not counted. If the header
    does not contain exactly the encounter columns, every data line in the file is invalid.
    """
    return check_files(
        load_table(spark, data_dir, "encounter_csv_lines"), ENCOUNTER_SCHEMA
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types separately for each CSV file to expose schema drift.

    Returns one row per file and header field, with the narrowest type (bigint, double, date or
    string) that fits all its values and the number of values used to infer it.
    """
    return infer_column_types(load_table(spark, data_dir, "encounter_csv_lines"))


def load_encounter_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed table and return it, quarantining invalid lines.

    The archived lines are first written back to CSV files. Columns are matched by each file's
    header. A line with any type mismatch is quarantined in full, so a null in the result always
    represents an empty field.
    """
    columns = ["file_name", *ENCOUNTER_SCHEMA.names]
    return read_table(spark, _load_exports(Sandbox(spark), data_dir, columns))


def csv_to_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports, publish valid rows with the standard rules and return the output.

    This is the end-to-end pipeline from raw files to a shareable table. Quarantined lines are
    excluded from both the release and code assignment.
    """
    sandbox = Sandbox(spark)
    input_table = _load_exports(sandbox, data_dir, ENCOUNTER_SCHEMA.names)
    return deidentify_table(
        spark, store_config(sandbox, input_table, STANDARD_RULES)
    ).output()


def _load_exports(sandbox: Sandbox, data_dir: str, columns: list[str]) -> str:
    """Write the archived lines to CSV files, load them and return the typed table's name."""
    spark = sandbox.spark
    export_dir = sandbox.folder("exports")
    write_files(load_table(spark, data_dir, "encounter_csv_lines"), export_dir)
    with staging_scope():
        load_result = load_exports(read_lines(spark.read, export_dir), ENCOUNTER_SCHEMA)
        sandbox.store("quarantine", load_result.quarantine)
        return sandbox.store("encounters", load_result.rows.select(columns))
