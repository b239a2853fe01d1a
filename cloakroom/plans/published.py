"""Read and publish a release's output and mapping tables, keeping them consistent."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.errors import IncompleteReleaseError
from cloakroom.functions.names import ROW_ID
from cloakroom.plans.release import Release
from cloakroom.settings import COMPRESSION
from cloakroom.sources import parts, tables

logger = logging.getLogger(__name__)

_RELEASE_ID_PROPERTY = "cloakroom.release_id"
_ROWS_PER_PART_PROPERTY = "cloakroom.rows_per_part"
_DRAFT_INFIX = "__draft_"
_LEDGER_SUFFIX = "__ledger"


@dataclass(frozen=True)
class PublishedRelease:
    """An output table and its mapping table.

    Both are written as drafts and renamed only once both are complete, so a failed write leaves
    the previous release intact. The two renames are not atomic, and pairing a new mapping with an
    old output would re-identify the wrong people. Both tables therefore store a release id, and
    ``read`` checks that the ids match.

    ``within`` lists the columns, if any, that split the tables into one partition per release.
    """

    spark: SparkSession
    output_name: str
    mapping_name: str
    within: Sequence[str] = ()

    @property
    def ledger_name(self) -> str:
        """Name of the restricted table holding the history of an incrementally updated release."""
        return self.mapping_name + _LEDGER_SUFFIX

    def output(self) -> DataFrame:
        """Read only the output table, as its recipients would."""
        return tables.read_table(self.spark, self.output_name).drop(*parts.PARTITIONING)

    def read(self) -> Release:
        """Read both tables, raising ``IncompleteReleaseError`` if missing or inconsistent."""
        table_names = (self.output_name, self.mapping_name)
        for name in table_names:
            if not tables.table_exists(self.spark, name):
                raise IncompleteReleaseError(f"{name} has not been written")
        if self._id_of(self.mapping_name) != self.release_id():
            raise IncompleteReleaseError(
                f"{' and '.join(table_names)} come from different runs"
            )
        if parts.has_pending_swap(self.spark, self.mapping_name):
            raise IncompleteReleaseError(
                f"a change to {self.output_name} stopped; call recover"
            )
        mapping_df = tables.read_table(self.spark, self.mapping_name).drop(
            *parts.PARTITIONING
        )
        return Release(self.output(), mapping_df)

    def release_id(self) -> str | None:
        return self._id_of(self.output_name)

    def part_of_row(self) -> Column | None:
        """Return an expression for a row's part id, or None if not partitioned by row id range."""
        part_size = tables.get_table_properties(self.spark, self.output_name).get(
            _ROWS_PER_PART_PROPERTY
        )
        return _row_part_id(int(part_size)) if part_size else None

    def write(self, release: Release, rows_per_part: int | None = None) -> None:
        """Create or replace both tables. The new contents may be derived from the old ones."""
        self.write_drafts(release, rows_per_part)
        self.switch()

    def write_drafts(
        self, release: Release, rows_per_part: int | None = None, in_order: bool = False
    ) -> None:
        """Write both tables under draft names, dropping the drafts if either write fails.

        ``rows_per_part`` partitions them by row id range, so later updates rewrite only the
        affected partitions. Set ``in_order`` to skip the sort if the output is already sorted.
        """
        self.recover()
        release_id = uuid.uuid4().hex
        properties = {_RELEASE_ID_PROPERTY: release_id}
        partition_cols = list(self.within)
        dfs_by_table = {self.output_name: release.output}
        if release.mapping is not None:
            dfs_by_table = {self.mapping_name: release.mapping, **dfs_by_table}
        elif tables.table_exists(self.spark, self.mapping_name):
            logger.warning(
                "nothing is masked; the older %s is left as it is", self.mapping_name
            )
        if rows_per_part:
            properties[_ROWS_PER_PART_PROPERTY] = str(rows_per_part)
            partition_cols += parts.PARTITIONING

        with ExitStack() as rollback:
            for name, df in dfs_by_table.items():
                if rows_per_part:
                    df = df.withColumn(parts.PART, _row_part_id(rows_per_part))
                    df = parts.with_initial_edition(df)
                if name == self.output_name:
                    df = tables.sort_by_row_id(df, partition_cols, in_order)
                draft = name + _DRAFT_INFIX + release_id
                tables.ensure_table(
                    self.spark, draft, df.schema, partition_cols, COMPRESSION
                )
                rollback.callback(tables.drop_table, self.spark, draft)
                tables.insert_rows(df, draft)
            # Set the output's properties last: its release id is the commit marker for both drafts.
            for name in dfs_by_table:
                tables.set_table_properties(
                    self.spark, name + _DRAFT_INFIX + release_id, properties
                )
            rollback.pop_all()

    def switch(self) -> None:
        """Rename completed draft tables to their published names."""
        for name in self.switch_steps():
            logger.info("published %s", name)

    def switch_steps(self) -> Iterator[str]:
        """Publish one draft per step and yield its new name.

        The mapping is published first so that every published code can be re-identified.
        """
        for output_draft in tables.list_tables_with_prefix(
            self.spark, self.output_name + _DRAFT_INFIX
        ):
            if (release_id := self._id_of(output_draft)) is None:
                logger.warning(
                    "%s is unfinished; drop it unless a job is writing it", output_draft
                )
                continue
            for name in (self.mapping_name, self.output_name):
                if tables.table_exists(
                    self.spark, draft := name + _DRAFT_INFIX + release_id
                ):
                    tables.drop_table(self.spark, name)
                    tables.rename_table(self.spark, draft, name)
                    yield name

    def recover(self) -> None:
        """Complete any interrupted swap. Every write operation calls this first."""
        self.switch()
        if tables.table_exists(self.spark, self.mapping_name):
            parts.commit_pending_swap(self.spark, self.mapping_name)

    def _id_of(self, table_name: str) -> str | None:
        return tables.get_table_properties(self.spark, table_name).get(
            _RELEASE_ID_PROPERTY
        )


def _row_part_id(rows_per_part: int) -> Column:
    return F.expr(f"({ROW_ID} - 1) div {rows_per_part:d}")
