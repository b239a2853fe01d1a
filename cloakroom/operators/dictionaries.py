"""Dictionaries that map the distinct values of a column to their codes.

The dictionaries for all masked columns are built with one scan, one aggregation and one range
sort. Values are aggregated before they are sorted, so frequent values do not skew the sort.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from cloakroom.functions.draws import Seed, keyed_digest
from cloakroom.functions.names import column
from cloakroom.functions.values import from_text, sort_keys, to_text
from cloakroom.operators.cells import COLUMN_NO, USES, CellLayout
from cloakroom.operators.joins import HotKeys, hot_keys_of_counts, union_all
from cloakroom.operators.numbering import (
    AddressRun,
    get_range_id,
    sort_into_ranges,
    stage_with_address,
    addresses_to_positions,
)
from cloakroom.settings import HOT_KEY_ROWS

VALUE = "value"
CODE = "code"

# Size of an entry in a broadcast hash table, excluding the bytes of a string or binary value.
ENTRY_BYTES = 64


@dataclass(frozen=True)
class Dictionary:
    """The value-to-code mapping for one column.

    ``entries`` has one row per distinct ``value``, with its ``code`` and row count (``uses``). If
    codes are assigned per ``within`` group, it also has the grouping columns, as ``group0``, ...
    """

    entries: DataFrame
    size_bytes: int
    has_hot_value: bool
    within: tuple[str, ...] = ()

    @property
    def keys(self) -> list[str]:
        """The columns of ``entries`` that identify an entry."""
        return [*_group_columns(self.within), VALUE]

    def hot_keys(self) -> HotKeys:
        """Return the keys that are frequent enough to need salting in a join."""
        if not self.has_hot_value:
            return {}
        return hot_keys_of_counts(self.entries, self.keys, F.col(USES))


def build_dictionaries(
    df: DataFrame,
    columns: Sequence[str],
    within: Sequence[str] = (),
    secret: Seed | None = None,
) -> dict[str, Dictionary]:
    """Assign the codes 1..D to the D distinct values of each column, nulls first.

    Codes are ordered by value or, given a ``secret``, by a keyed digest of each value, which hides
    the value order. With ``within``, each group of rows gets its own block of consecutive codes.
    """
    if not columns:
        return {}
    layout = CellLayout(df.schema, columns)
    group_cols = _group_columns(within)
    counts = layout.count_values(
        df, **dict(zip(group_cols, map(column, within), strict=True))
    )
    order_by = layout.slots
    if secret is not None:
        counts = counts.withColumn("digest", _digest(layout, secret))
        order_by = ["digest"]
    ranked_dicts = _assign_codes(
        counts, layout, [*group_cols, *order_by], keep=group_cols
    )
    return {
        name: replace(ranked, within=tuple(within))
        for name, ranked in ranked_dicts.items()
    }


def extend_dictionaries(
    df: DataFrame, stored_df: DataFrame, max_codes: Mapping[str, int]
) -> dict[str, Dictionary]:
    """Assign codes to the values of ``df``, preserving all previously assigned codes.

    ``stored_df`` has ``column_name``, ``original_value`` and ``code``, and may contain duplicates.
    ``max_codes`` maps each column to encode to its highest existing code; new values continue
    from it in ascending order. The result covers only the values of ``df``. All of ``stored_df``
    is shuffled, so filter a large dictionary first.
    """
    if not max_codes:
        return {}
    layout = CellLayout(df.schema, list(max_codes))
    cell_cols = [COLUMN_NO, *layout.slots]
    matched = (
        union_all([layout.count_values(df), _parse_stored_entries(stored_df, layout)])
        .groupBy(cell_cols)
        .agg(F.sum(USES).alias(USES), F.max("known_code").alias("known_code"))
        .filter(F.col(USES).isNotNull())
    )
    # Nulls sort first, so new values (null known_code) get the first ranks in their column.
    ranked_dicts = _assign_codes(
        matched, layout, ["known_code", *layout.slots], keep=["known_code"]
    )
    dictionaries = {}
    for name, ranked in ranked_dicts.items():
        code = F.coalesce(F.col("known_code"), F.col(CODE) + max_codes[name])
        dictionaries[name] = replace(
            ranked, entries=ranked.entries.withColumn(CODE, code).drop("known_code")
        )
    return dictionaries


def get_max_codes(stored_df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the highest stored ``code`` for each of ``columns``, or 0 if it has none."""
    max_codes = dict(stored_df.groupBy("column_name").agg(F.max(CODE)).collect())
    return {name: max_codes.get(name, 0) for name in columns}


def serialize_dictionary(name: str, dictionary: Dictionary) -> DataFrame:
    """Convert a dictionary to its storage schema: ``column_name``, ``code``, ``original_value``."""
    original = to_text(F.col(VALUE), dictionary.entries.schema[VALUE].dataType)
    return dictionary.entries.select(
        F.lit(name).alias("column_name"), CODE, original.alias("original_value")
    )


def _group_columns(within: Sequence[str]) -> list[str]:
    return [f"group{index}" for index in range(len(within))]


def _digest(layout: CellLayout, secret: Seed) -> Column:
    """Return the SHA-256 of ``<secret>:<column name>:<value>``; null for a null value."""
    text = F.coalesce(
        *[to_text(F.col(slot), dtype) for slot, dtype in layout.slot_types.items()]
    )
    return F.unhex(
        keyed_digest(secret, F.concat(layout.column_name(), F.lit(":"), text))
    )


def _parse_stored_entries(stored_df: DataFrame, layout: CellLayout) -> DataFrame:
    """Parse stored entries into typed cells, where 0.0 and -0.0 compare equal again."""
    name = F.col("column_name")
    slots = []
    for slot, dtype in layout.slot_types.items():
        uses_slot = name.isin(
            [col for col in layout.columns if layout.slot_of[col] == slot]
        )
        slots.append(
            from_text(F.when(uses_slot, F.col("original_value")), dtype).alias(slot)
        )
    column_index = (F.array_position(F.lit(layout.columns), name) - 1).cast("int")
    return stored_df.filter(name.isin(layout.columns)).select(
        column_index.alias(COLUMN_NO), *slots, F.col(CODE).alias("known_code")
    )


def _assign_codes(
    counts: DataFrame, layout: CellLayout, order_by: Sequence[str], keep: Sequence[str]
) -> dict[str, Dictionary]:
    """Rank each column's distinct values by ``order_by`` and compute each dictionary's stats."""
    sorted_df = sort_into_ranges(
        counts, sort_keys(counts.schema, [COLUMN_NO, *order_by])
    )
    staged = stage_with_address(
        sorted_df.select(COLUMN_NO, *keep, *layout.slots, USES), "address"
    )
    # Each column's entries are contiguous, so this collects at most (ranges + columns) rows.
    range_stats = (
        staged.groupBy(get_range_id(F.col("address")), COLUMN_NO)
        .agg(
            F.min("address").alias("first_address"),
            F.count("*").alias("entries"),
            F.sum(estimate_entry_bytes(staged.schema)).alias("size_bytes"),
            (F.max(USES) >= HOT_KEY_ROWS.get(counts.sparkSession)).alias(
                "has_hot_value"
            ),
        )
        .collect()
    )
    runs = sorted(AddressRun(row.first_address, row.entries) for row in range_stats)
    ranked = addresses_to_positions(staged, "address", runs).withColumnRenamed(
        "address", "position"
    )

    dictionaries = {}
    offset = 0
    for column_index, name in enumerate(layout.columns):
        column_stats = [row for row in range_stats if row[COLUMN_NO] == column_index]
        value = F.col(layout.slot_of[name])
        code = F.col("position") - offset
        dictionaries[name] = Dictionary(
            entries=ranked.filter(layout.is_column(name)).select(
                *keep, value.alias(VALUE), code.alias(CODE), USES
            ),
            size_bytes=sum(row.size_bytes for row in column_stats),
            has_hot_value=any(row.has_hot_value for row in column_stats),
        )
        offset += sum(row.entries for row in column_stats)
    return dictionaries


def estimate_entry_bytes(schema: StructType) -> Column:
    """Estimate an entry's size in a hash table, which stores the value in both the key and row."""
    lengths = [
        2 * F.coalesce(F.octet_length(column(field.name)).cast("long"), F.lit(0))
        for field in schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    return sum(lengths, F.lit(ENTRY_BYTES))
