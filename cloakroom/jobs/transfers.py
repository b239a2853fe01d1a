"""Move the hospital's data into and out of the catalog."""

from pyspark.sql import DataFrame, SparkSession

from cloakroom.jobs.hospital import load_table, table_path
from cloakroom.jobs.releases import deidentify_orders_repeatably
from cloakroom.jobs.rules import map_patient_names
from cloakroom.sources.csv_files import read_csv, write_csv
from cloakroom.sources.sandbox import Sandbox
from cloakroom.sources.tables import read_table, write_mapping, write_output
from cloakroom.staging import staging_scope


def read_patients_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the patients table in the catalog and read it by its three-part name.

    This is how a config's input is resolved. No files are copied; all rows are returned unchanged.
    """
    table_name = Sandbox(spark).attach("patients", table_path(data_dir, "patients"))
    return read_table(spark, f"{spark.catalog.currentCatalog()}.{table_name}")


def exchange_claims_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claims to CSV and read them back with their schema; empty strings become null.

    The read is strict and intended for trusted sources: it fails on a mismatched header or a
    malformed line. Decimals and dates round-trip exactly.
    """
    claims_df = load_table(spark, data_dir, "claims")
    csv_dir = f"{Sandbox(spark).folder('exchange')}/claims"
    write_csv(claims_df, csv_dir)
    return read_csv(spark, csv_dir, claims_df.schema)


def store_order_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deterministic orders release as a sorted table and read it back.

    Row IDs are sorted across files, so a lookup of a few IDs opens only a few files.
    """
    sandbox = Sandbox(spark)
    with staging_scope():
        write_output(
            deidentify_orders_repeatably(spark, data_dir), sandbox.name("output")
        )
    return sandbox.read("output")


def store_patient_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the patient mapping as a table and read it back.

    It has three rows per patient and contains plaintext names, so it belongs in a restricted
    database.
    """
    sandbox = Sandbox(spark)
    with staging_scope():
        write_mapping(map_patient_names(spark, data_dir), sandbox.name("mapping"))
    return sandbox.read("mapping")
