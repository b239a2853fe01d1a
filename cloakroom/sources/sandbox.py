"""A temporary database for running jobs end to end without modifying existing tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cloakroom.sources.tables import read_table, sql_string_literal, write_table
from cloakroom.staging import ScratchFolder, register_cleanup


class Sandbox:
    """A temporary database in the shared folder, dropped when its ``staging_scope`` exits.

    Outside a scope, its files are deleted on application exit, but the database entry remains in a
    persistent catalog.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.database = f"cloakroom_{uuid.uuid4().hex}"
        self._folder = ScratchFolder(spark, "sandbox")
        spark.sql(
            f"CREATE DATABASE {self.database} LOCATION {sql_string_literal(self.folder('tables'))}"
        )
        register_cleanup(self._drop)

    def name(self, table: str) -> str:
        """Return the qualified name of a sandbox table."""
        return f"{self.database}.{table}"

    def folder(self, name: str) -> str:
        """Create a folder in the sandbox if it does not exist, and return its path."""
        return self._folder.subfolder(name)

    def attach(self, table: str, parquet_path: str) -> str:
        """Register existing Parquet files as an external table, without copying them."""
        self.spark.catalog.createTable(
            self.name(table), path=parquet_path, source="parquet"
        )
        return self.name(table)

    def store(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a table and return its qualified name."""
        write_table(df, self.name(table))
        return self.name(table)

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.name(table))

    def _drop(self) -> None:
        """Drop the database and delete its folder. External table files are not deleted."""
        self.spark.sql(f"DROP DATABASE {self.database} CASCADE")
        self._folder.remove()
