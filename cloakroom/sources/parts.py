"""Replace selected partitions across multiple tables without rewriting the others.

New rows are written once, to folders not yet visible to readers. After all writes succeed, the
pending swap is journaled and then applied in the catalog by dropping the old partitions and adding
the new ones. A failed write therefore changes nothing, and an interrupted swap is safe to retry.
"""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.settings import COMPRESSION, sortable_splits
from cloakroom.sources import tables
from cloakroom.staging import ScratchFolder, list_folder

# PART is a partition number the table's owner derives from each row. EDITION versions each update.
PART, EDITION = PARTITIONING = ("release_part", "release_edition")

_PENDING_SWAP_PROPERTY = "cloakroom.pending_switch"


class PartReplacement(NamedTuple):
    """New ``rows`` for a table, including the ``PART`` column, and the partitions they replace."""

    table: str
    rows: DataFrame
    replaced: Sequence[int] = ()


def with_initial_edition(df: DataFrame) -> DataFrame:
    return df.withColumn(EDITION, F.lit("first"))


def replace_parts(
    replacements: Sequence[PartReplacement],
    journal_table: str,
    properties: Mapping[str, object],
) -> None:
    """Apply all ``replacements`` or none, setting ``properties`` on ``journal_table`` on commit."""
    spark = replacements[0].rows.sparkSession
    table_swaps = []
    with ExitStack() as rollback, sortable_splits(spark):
        for table, df, replaced in replacements:
            location = tables.table_location(spark, table)
            folder = ScratchFolder(spark, "edition", keep_at_exit=True, parent=location)
            rollback.callback(folder.remove)
            df.write.mode("append").partitionBy(PART).save(
                folder.path, compression=COMPRESSION
            )
            table_swaps.append((table, folder.path, list(replaced)))
        rollback.pop_all()
    pending = {"edition": uuid.uuid4().hex, "tables": table_swaps, "notes": properties}
    tables.write_json_properties(
        spark, journal_table, {_PENDING_SWAP_PROPERTY: pending}
    )
    commit_pending_swap(spark, journal_table)


def has_pending_swap(spark: SparkSession, journal_table: str) -> bool:
    return (
        tables.read_json_property(spark, journal_table, _PENDING_SWAP_PROPERTY)
        is not None
    )


def commit_pending_swap(spark: SparkSession, journal_table: str) -> None:
    """Apply the partition swap recorded on ``journal_table``, if any. No data is moved."""
    if (
        pending := tables.read_json_property(
            spark, journal_table, _PENDING_SWAP_PROPERTY
        )
    ) is None:
        return
    edition = pending["edition"]
    for table, folder, replaced in pending["tables"]:
        replaced_ids = set(map(str, replaced))
        stale_partitions = [
            partition
            for partition in tables.list_partitions(spark, table)
            if partition[PART] in replaced_ids and partition[EDITION] != edition
        ]
        new_partitions = {
            f"{folder}/{name}": {PART: name.removeprefix(f"{PART}="), EDITION: edition}
            for name in list_folder(spark, folder)
            if name.startswith(f"{PART}=")
        }
        tables.drop_partitions(spark, table, stale_partitions)
        tables.add_partitions(spark, table, new_partitions)
    tables.write_json_properties(
        spark, journal_table, {**pending["notes"], _PENDING_SWAP_PROPERTY: None}
    )
