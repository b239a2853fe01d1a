"""Utilities for catalog tables, named ``database.table`` or ``catalog.database.table``."""

import json
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cloakroom.functions.names import ROW_ID, quoted


def quote_identifier(name: str) -> str:
    """Quote each part of a qualified name to prevent SQL injection from config values."""
    return ".".join(map(quoted, name.split(".")))


def canonical_name(spark: SparkSession, name: str) -> str:
    """Normalize a table name by lowercasing it and stripping the current catalog prefix."""
    return name.lower().removeprefix(f"{spark.catalog.currentCatalog().lower()}.")


def table_exists(spark: SparkSession, name: str) -> bool:
    try:
        return spark.catalog.tableExists(quote_identifier(name))
    except AnalysisException as error:
        # Spark raises this error for a three-part name with an unknown catalog.
        if error.getCondition() == "REQUIRES_SINGLE_PART_NAMESPACE":
            return False
        raise


def database_exists(spark: SparkSession, table_name: str) -> bool:
    """Return whether the database in a qualified table name exists."""
    return spark.catalog.databaseExists(quote_identifier(table_name.rpartition(".")[0]))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, so that writes from other sessions are visible."""
    spark.catalog.refreshTable(quote_identifier(name))
    return spark.table(quote_identifier(name))


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Create or replace a table, optionally partitioned by ``partition_by``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(quote_identifier(name))


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by name."""
    df.write.mode("append").saveAsTable(quote_identifier(name))


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Create an empty table if it does not exist."""
    partitioning = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    options = (
        f"OPTIONS (compression {sql_string_literal(compression)})"
        if compression
        else ""
    )
    columns = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({columns}) {options} {partitioning}"
    )


def insert_rows(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert rows into an existing table with any partitioning, matching columns by name."""
    aligned_df = df.select(*map(quoted, read_table(df.sparkSession, name).columns))
    aligned_df.write.insertInto(quote_identifier(name), overwrite)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(name)}")


def rename_table(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a table within its database."""
    without_catalog = ".".join(new_name.split(".")[-2:])
    spark.sql(
        f"ALTER TABLE {quote_identifier(name)} RENAME TO {quote_identifier(without_catalog)}"
    )


def list_tables_with_prefix(spark: SparkSession, prefix: str) -> list[str]:
    """Return the qualified table names that start with ``prefix``."""
    database, _, table_prefix = prefix.rpartition(".")
    tables = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
    return [
        f"{database}.{name}"
        for _, name, _ in tables
        if name.lower().startswith(table_prefix.lower())
    ]


def sort_by_row_id(
    df: DataFrame, partition_by: Sequence[str] = (), in_order: bool = False
) -> DataFrame:
    """Sort rows so each table partition is ordered by ``row_id``, within and across its files.

    Set ``in_order`` to skip the shuffle. The caller must then guarantee that ids already ascend
    across DataFrame partitions, as they do for rows numbered in read order.
    """
    sort_cols = [*map(quoted, partition_by), ROW_ID]
    return df.sortWithinPartitions(sort_cols) if in_order else df.sort(sort_cols)


def write_output(
    df: DataFrame, name: str, partition_by: Sequence[str] = (), in_order: bool = False
) -> None:
    """Create or replace a de-identified table, sorted with ``sort_by_row_id``."""
    write_table(sort_by_row_id(df, partition_by, in_order), name, partition_by)


def write_mapping(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Create or replace a mapping table. Restrict access: it holds original values in plaintext."""
    mapping_df = df.select(
        ROW_ID,
        "column_name",
        "original_value",
        "de_id_value",
        *map(quoted, partition_by),
    )
    write_table(mapping_df, name, partition_by)


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(name)}").collect())


def set_table_properties(
    spark: SparkSession, name: str, properties: Mapping[str, str]
) -> None:
    pairs = ", ".join(
        f"{sql_string_literal(key)} = {sql_string_literal(value)}"
        for key, value in properties.items()
    )
    spark.sql(f"ALTER TABLE {quote_identifier(name)} SET TBLPROPERTIES ({pairs})")


def write_json_properties(
    spark: SparkSession, name: str, notes: Mapping[str, object]
) -> None:
    """Store small JSON values as table properties in a single statement.

    Values are hex-encoded because Spark redacts any property containing a word such as "token".
    """
    encoded = {key: json.dumps(value).encode().hex() for key, value in notes.items()}
    set_table_properties(spark, name, encoded)


def read_json_property(spark: SparkSession, name: str, key: str) -> object | None:
    encoded = get_table_properties(spark, name).get(key)
    return json.loads(bytes.fromhex(encoded)) if encoded else None


def table_location(spark: SparkSession, name: str) -> str:
    [description] = spark.sql(
        f"DESCRIBE EXTENDED {quote_identifier(name)} AS JSON"
    ).first()
    return unquote(json.loads(description)["location"])


def list_partitions(spark: SparkSession, name: str) -> list[dict[str, str]]:
    """Return a table's partition specs, with string values, without reading any data files."""
    paths = spark.sql(f"SHOW PARTITIONS {quote_identifier(name)}").collect()
    return [
        dict(map(unquote, part.split("=")) for part in path.split("/"))
        for (path,) in paths
    ]


def add_partitions(
    spark: SparkSession, name: str, folders: Mapping[str, Mapping[str, str]]
) -> None:
    """Register missing partitions from ``folders``, a map of existing paths to partition specs."""
    clauses = [
        f"{_partition_clause(folders[path])} LOCATION {sql_string_literal(path)}"
        for path in folders
    ]
    if clauses:
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} ADD IF NOT EXISTS {' '.join(clauses)}"
        )


def drop_partitions(
    spark: SparkSession, name: str, partitions: Sequence[Mapping[str, str]]
) -> None:
    if partitions:
        clauses = ", ".join(map(_partition_clause, partitions))
        spark.sql(f"ALTER TABLE {quote_identifier(name)} DROP IF EXISTS {clauses}")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literal rows that can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def sql_string_literal(value: str) -> str:
    """Return ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition: Mapping[str, str]) -> str:
    values = ", ".join(
        f"{quoted(name)} = {sql_string_literal(value)}"
        for name, value in partition.items()
    )
    return f"PARTITION ({values})"
