"""Persistent state of a release across updates: its codes, versions, appended keys and erasures.

A value disappears from the output and the mapping when its last row is deleted. The ledger is an
append-only, restricted table stored alongside the mapping. Instead of plaintext originals, it holds
salted digests that identify a value when it is ingested again. A value from the initial publication
gets a digest only when one of its rows is deleted; until then it is looked up in the mapping. A new
release starts a new ledger.
"""

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from enum import IntEnum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from cloakroom.custody.codes import get_code_entries
from cloakroom.functions.draws import keyed_digest
from cloakroom.functions.names import ROW_ID, column, quoted, make_unique_name
from cloakroom.functions.values import to_text
from cloakroom.operators.bitmaps import RowIdSet, apply_bloom_filter
from cloakroom.operators.dictionaries import (
    CODE,
    Dictionary,
    serialize_dictionary,
    extend_dictionaries,
)
from cloakroom.operators.joins import (
    balanced_join,
    stage_matching_rows,
    prefilter_by_keys,
    null_safe_join,
    union_all,
)
from cloakroom.plans.published import PublishedRelease
from cloakroom.plans.release import Release
from cloakroom.sources import parts, tables
from cloakroom.sources.parts import PART, PartReplacement
from cloakroom.staging import stage

# Row ids per partition, used to partition a release that was published without row id ranges.
ROWS_PER_PART = 10_000_000

_SCHEMA = (
    "column_name string, digest binary, code long, version string, sequence string"
)
_ORIGIN_KEY = "cloakroom.origin"
_STATE_KEY = "cloakroom.ledger_state"


class EntryKind(IntEnum):
    """Ledger entry kinds. Each has its own table partition, so a lookup scans only that kind."""

    CODE = auto()
    ERASED_PERSON = auto()
    APPENDED_KEY = auto()
    APPLIED_CHANGE = auto()
    ERASED_VERSION = auto()


@dataclass(frozen=True)
class LedgerState:
    """High-water marks for row ids and codes, and the columns used to identify erased people."""

    row_id: int
    codes: Mapping[str, int]
    erased_by: Sequence[str] = field(default_factory=list)


@dataclass(frozen=True)
class Ledger:
    published: PublishedRelease
    salt: str
    state: LedgerState

    @classmethod
    def open(cls, published: PublishedRelease, masked_cols: Sequence[str]) -> "Ledger":
        """Return the ledger of a release, initializing it from the output on first use."""
        spark = published.spark
        table = published.ledger_name
        published.recover()
        release = published.read()
        if published.within:
            raise ValueError(
                "separate releases have separate codes, and cannot share a ledger"
            )
        if published.part_of_row() is None:
            published.write(release, ROWS_PER_PART)
        origin = tables.table_exists(spark, table) and tables.read_json_property(
            spark, table, _ORIGIN_KEY
        )
        if not origin or origin["release_id"] != published.release_id():
            return cls._derive(published, masked_cols)
        state = LedgerState(
            **tables.read_json_property(spark, published.mapping_name, _STATE_KEY)
        )
        return cls(published, origin["salt"], state)

    def entries(self, kind: EntryKind) -> DataFrame:
        stored = tables.read_table(self.published.spark, self.published.ledger_name)
        return stored.filter(F.col(PART) == kind.value).drop(*parts.PARTITIONING)

    def dictionaries(self, df: DataFrame) -> dict[str, Dictionary]:
        """Build dictionaries for the masked values in ``df``, reusing previously assigned codes."""
        value_structs = [
            F.struct(F.lit(name).alias("column_name"), text.alias("original_value"))
            for name in self.state.codes
            for text in _text_representations(df.schema[name])
        ]
        values = stage(df.select(F.inline(F.array(*value_structs))).distinct())
        # Deduplicate before the join so that frequent values do not skew it.
        mapping_codes = apply_bloom_filter(
            get_code_entries(self.published.read().mapping), values, values.columns
        )
        mapping_codes = null_safe_join(
            mapping_codes.distinct(), values, values.columns, "left_semi"
        )

        digests = values.withColumn("digest", self._digest_of_entry())
        ledger_codes = prefilter_by_keys(
            self.entries(EntryKind.CODE).select("digest", CODE), digests, ["digest"]
        )
        ledger_codes = ledger_codes.join(digests, "digest").drop("digest")
        return extend_dictionaries(
            df, mapping_codes.unionByName(ledger_codes), self.state.codes
        )

    def new_codes(self, dictionaries: Mapping[str, Dictionary]) -> DataFrame:
        """Return ledger entries for the newly assigned codes in ``dictionaries``."""
        new_entries = union_all(
            serialize_dictionary(name, dictionaries[name]).filter(
                F.col(CODE) > max_code
            )
            for name, max_code in self.state.codes.items()
        )
        return self._without_originals(new_entries)

    def digests(self, df: DataFrame, name: str) -> DataFrame:
        """Return a digest entry for each distinct value of a column."""
        digest = self._digest_of_value(df.schema[name]).alias("digest")
        return df.select(F.lit(name).alias("column_name"), digest).distinct()

    def flag(
        self, df: DataFrame, kind: EntryKind, names: Sequence[str], flag_col: str
    ) -> DataFrame:
        """Add ``flag_col``, true where any column in ``names`` matches an entry of this kind."""
        digest_col, found_col = (
            make_unique_name(base, df.columns) for base in ("digest", "found")
        )
        flagged = df.withColumn(flag_col, F.lit(False))
        for name in names:
            lookup_keys = self.digests(df, name)
            matches = stage_matching_rows(
                self.entries(kind).select("digest"), lookup_keys, ["digest"]
            )
            hashed = flagged.withColumn(
                digest_col, self._digest_of_value(df.schema[name])
            )
            flagged = (
                balanced_join(
                    hashed,
                    matches.toDF(digest_col).withColumn(found_col, F.lit(1)),
                    [digest_col],
                )
                .withColumn(flag_col, F.col(flag_col) | F.col(found_col).isNotNull())
                .drop(digest_col, found_col)
            )
        return flagged

    def commit(
        self,
        entries: Mapping[EntryKind, DataFrame],
        gone: DataFrame | None = None,
        added: Release | None = None,
        new_row_ids: int = 0,
    ) -> None:
        """Atomically write ``entries``, delete the row ids in ``gone`` and insert ``added``.

        Only partitions with deleted rows are rewritten, and their rows are not shuffled: each new
        output file is sorted by row id independently. Every effective change adds an entry or
        deletes a row, so a commit that does neither is a no-op.
        """
        published = self.published
        new_entries = self._stored_form(entries)
        part_expr = published.part_of_row()
        affected_parts = []
        if gone is not None:
            affected_parts = [
                part_id for (part_id,) in gone.select(part_expr).distinct().collect()
            ]
        if affected_parts:
            deleted_ids = RowIdSet.of(gone)
            deleted_codes = get_code_entries(
                deleted_ids.pick(self._rows_in(published.mapping_name, affected_parts))
            )
            deleted_codes = self._without_originals(deleted_codes.distinct())
            new_entries = new_entries.unionByName(
                self._stored_form({EntryKind.CODE: deleted_codes})
            )
        new_entries = stage(new_entries)
        entry_stats = (
            new_entries.groupBy(PART, "column_name").agg(F.max(CODE)).collect()
        )
        if not entry_stats and not affected_parts:
            return

        replacements = [PartReplacement(published.ledger_name, new_entries)]
        table_names = (published.output_name, published.mapping_name)
        for name, new_rows in zip(table_names, added or (None, None), strict=True):
            stored = tables.read_table(published.spark, name)
            df = self._rows_in(name, affected_parts)
            if affected_parts:
                df = deleted_ids.drop(df)
            if new_rows is not None:
                df = df.unionByName(new_rows.select(*map(quoted, df.columns)))
            df = df.withColumn(PART, part_expr).to(stored.drop(parts.EDITION).schema)
            if name == published.output_name:
                df = df.sortWithinPartitions(PART, ROW_ID)
            replacements.append(PartReplacement(name, df, affected_parts))

        max_codes = {
            name: code for kind, name, code in entry_stats if kind == EntryKind.CODE
        }
        erased_by = {
            name for kind, name, _ in entry_stats if kind == EntryKind.ERASED_PERSON
        }
        state = LedgerState(
            self.state.row_id + new_row_ids,
            {
                name: max(prev_max, max_codes.get(name, 0))
                for name, prev_max in self.state.codes.items()
            },
            sorted({*self.state.erased_by, *erased_by}),
        )
        parts.replace_parts(
            replacements, published.mapping_name, {_STATE_KEY: asdict(state)}
        )

    @classmethod
    def _derive(
        cls, published: PublishedRelease, masked_cols: Sequence[str]
    ) -> "Ledger":
        spark = published.spark
        output = published.output()
        max_exprs = [
            F.zeroifnull(F.max(column(name))) for name in (ROW_ID, *masked_cols)
        ]
        max_row_id, *max_codes = output.agg(*max_exprs).first()
        state = LedgerState(max_row_id, dict(zip(masked_cols, max_codes, strict=True)))
        ledger = cls(published, secrets.token_hex(16), state)

        empty_df = parts.with_initial_edition(ledger._stored_form({}))
        tables.write_table(empty_df, published.ledger_name, parts.PARTITIONING)
        tables.write_json_properties(
            spark, published.mapping_name, {_STATE_KEY: asdict(state)}
        )
        origin = {"release_id": published.release_id(), "salt": ledger.salt}
        tables.write_json_properties(
            spark, published.ledger_name, {_ORIGIN_KEY: origin}
        )
        return ledger

    def _rows_in(self, table: str, part_ids: Sequence[int]) -> DataFrame:
        stored = tables.read_table(self.published.spark, table)
        return stored.filter(F.col(PART).isin(part_ids)).drop(*parts.PARTITIONING)

    def _without_originals(self, codes: DataFrame) -> DataFrame:
        return codes.withColumn("digest", self._digest_of_entry()).drop(
            "original_value"
        )

    def _stored_form(self, entries: Mapping[EntryKind, DataFrame]) -> DataFrame:
        empty_df = tables.literal_table(
            self.published.spark, [], f"{_SCHEMA}, {PART} long"
        )
        entry_dfs = [
            df.withColumn(PART, F.lit(kind.value)) for kind, df in entries.items()
        ]
        return union_all([empty_df, *entry_dfs])

    def _digest_of_entry(self) -> Column:
        return self._digest(F.col("column_name"), F.col("original_value"))

    def _digest_of_value(self, struct_field: StructField) -> Column:
        return self._digest(
            F.lit(struct_field.name),
            to_text(column(struct_field.name), struct_field.dataType),
        )

    def _digest(self, column_name: Column, text: Column) -> Column:
        return F.unhex(keyed_digest(self.salt, F.to_json(F.array(column_name, text))))


def _text_representations(masked_field: StructField) -> list[Column]:
    """Return the strings a mapping may store for a value. Only zero has two: 0.0 and -0.0."""
    values = [column(masked_field.name)]
    if isinstance(masked_field.dataType, FloatType | DoubleType):
        values.append(F.when(values[0] == 0, -values[0]).otherwise(values[0]))
    return [to_text(value, masked_field.dataType) for value in values]
