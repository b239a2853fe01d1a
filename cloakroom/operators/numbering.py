"""Consecutive row numbers and running totals over a table, without a single-partition window.

Each row is staged with an *address* that encodes its range (partition id) and its offset in that
range. Per-range row counts then convert addresses to global positions. Because the addresses are
materialized on disk, positions are stable across re-evaluations and task retries.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.functions.names import (
    ROW_ID,
    column,
    make_helper_names,
    quoted,
    make_unique_name,
)
from cloakroom.functions.values import sort_keys
from cloakroom.operators.joins import Spread, balanced_join, rebalance_if_skewed
from cloakroom.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS
from cloakroom.sources.tables import literal_table
from cloakroom.staging import stage

# monotonically_increasing_id() stores the partition id above a 33-bit row offset.
_ROW_OFFSET_BITS = 33

# Minimum target rows per range. Each range becomes a file, so this avoids small files.
_MIN_RANGE_ROWS = 10_000

# Offsets for up to this many ranges are inlined in the plan. Above that, they are joined as a table.
_MAX_INLINE_RANGES = 1_000

# Size of one run in a broadcast hash table.
_RUN_BYTES = 64


class AddressRun(NamedTuple):
    """A block of rows with consecutive addresses within one range."""

    first_address: int
    size: int


def sort_into_ranges(
    df: DataFrame, keys: Sequence[Column], row_count: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df``. Equal keys from different partitions may span ranges.

    A large enough ``row_count`` fixes the number of ranges. Otherwise adaptive query execution
    coalesces ranges by compressed size, which would put identical rows back in one partition.
    """
    partition_col = make_unique_name("origin", df.columns)
    num_partitions_arg = []
    if row_count is not None and row_count >= 2 * _MIN_RANGE_ROWS:
        num_partitions_arg = [
            min(row_count // _MIN_RANGE_ROWS, SHUFFLE_PARTITIONS.get(df.sparkSession))
        ]
    return (
        df.withColumn(partition_col, F.spark_partition_id())
        .repartitionByRange(*num_partitions_arg, *keys, column(partition_col))
        .drop(partition_col)
        .sortWithinPartitions(*keys)
    )


def stage_with_address(
    df: DataFrame, address_col: str, compression: str | None = None
) -> DataFrame:
    """Stage ``df`` in its current order, adding each row's address as ``address_col``."""
    return stage(
        df.withColumn(address_col, F.monotonically_increasing_id()), compression
    )


def get_range_id(address: Column) -> Column:
    return F.shiftright(address, _ROW_OFFSET_BITS).cast("int")


def addresses_to_positions(
    df: DataFrame, address_col: str, runs: Iterable[AddressRun]
) -> DataFrame:
    """Replace each address with its 1-based position in the concatenation of ``runs``.

    Input that is already in position order keeps that order.
    """
    spans, position = [], 1
    for first_address, size in runs:
        spans.append(
            (first_address, first_address + size - 1, position - first_address)
        )
        position += size
    address = F.col(address_col)

    offsets = {first >> _ROW_OFFSET_BITS: offset for first, _, offset in spans}
    range_count = max(offsets, default=0) + 1
    one_offset_per_range = all(
        offsets[first >> _ROW_OFFSET_BITS] == offset for first, _, offset in spans
    )
    if one_offset_per_range and range_count <= _MAX_INLINE_RANGES:
        offsets_sql = ", ".join(
            f"{offsets.get(range_id, 0)}L" for range_id in range(range_count)
        )
        return df.withColumn(
            address_col,
            address + F.get(F.expr(f"array({offsets_sql})"), get_range_id(address)),
        )

    first, last, offset = (
        make_unique_name(stem, df.columns) for stem in ("first", "last", "offset")
    )
    spans_df = literal_table(
        df.sparkSession, spans, f"{first} long, {last} long, {offset} long"
    )
    in_run = (get_range_id(address) == get_range_id(F.col(first))) & address.between(
        F.col(first), F.col(last)
    )
    can_broadcast = len(spans) * _RUN_BYTES <= BROADCAST_BYTES.get(df.sparkSession)
    positioned = (
        df.join(F.broadcast(spans_df) if can_broadcast else spans_df, in_run, "left")
        .withColumn(address_col, address + F.col(offset))
        .drop(first, last, offset)
    )
    return positioned if can_broadcast else positioned.sort(address_col)


def add_row_id(
    df: DataFrame,
    order_by: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Prepend a ``row_id`` column with the consecutive values 1..N.

    With ``order_by``, ids ascend by those columns (null first, then NaN, strings in byte order) and
    are deterministic as long as only identical rows tie. Without it, no sort is needed, and ids
    follow the order in which Spark reads the result, so it can be written in order without sorting.

    The rows are staged, so list the columns to ``keep`` if the others are only needed for sorting.
    """
    if ROW_ID in map(str.lower, df.columns):
        raise ValueError(f"the table already has a column {ROW_ID}")
    partition_stats = Spread.of(df)
    sorted_df = sort_rows(
        rebalance_if_skewed(df, partition_stats), order_by or (), partition_stats.rows
    )
    projected_df = sorted_df if keep is None else sorted_df.select(*map(quoted, keep))
    return number_rows(projected_df, keep_order=bool(order_by))


def sort_rows(
    df: DataFrame, order_by: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Sort by the ``order_by`` columns, if any. Pass ``row_count`` if many rows may tie."""
    return (
        sort_into_ranges(df, sort_keys(df.schema, order_by), row_count)
        if order_by
        else df
    )


def number_rows(
    df: DataFrame, keep_order: bool = True, compression: str | None = None
) -> DataFrame:
    """Stage ``df`` and prepend a ``row_id``, in input order if ``keep_order``, else read order."""
    staged = stage_with_address(df, ROW_ID, compression)
    runs = _get_runs_in_read_order(staged, F.col(ROW_ID))
    numbered = addresses_to_positions(
        staged, ROW_ID, sorted(runs) if keep_order else runs
    )
    return numbered.select(ROW_ID, *map(quoted, df.columns))


def renumber_within_groups(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Shift the global sequence numbers in ``columns`` so they start at 1 in each group."""
    min_cols = make_helper_names("first", columns, df.columns)
    group_mins = df.groupBy([column(name) for name in group_cols]).agg(
        *[F.min(column(name)).alias(min_col) for name, min_col in min_cols.items()]
    )
    renumbered = {
        name: column(name) - F.col(min_col) + 1 for name, min_col in min_cols.items()
    }
    return (
        balanced_join(df, stage(group_mins), group_cols)
        .withColumns(renumbered)
        .drop(*min_cols.values())
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named amount in ``totals``.

    Sums restart for each ``within`` group. To handle groups of any size, each range is summed
    separately and then offset by the total of the preceding ranges. Amounts must not be null.
    """
    group_col, address_col, range_col = (
        make_unique_name(stem, df.columns) for stem in ("group", "address", "part")
    )
    offset_cols = make_helper_names("carry", totals, df.columns)
    grouped = df.withColumn(
        group_col, F.struct(*map(quoted, within)) if within else F.lit(0)
    )
    sorted_df = sort_into_ranges(grouped, sort_keys(df.schema, [*within, *order_by]))
    staged = stage_with_address(sorted_df, address_col).withColumn(
        range_col, get_range_id(F.col(address_col))
    )

    preceding_ranges = (
        Window.partitionBy(group_col)
        .orderBy(range_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_offsets = (
        staged.groupBy(group_col, range_col)
        .agg(
            *[F.sum(amount).alias(offset_cols[name]) for name, amount in totals.items()]
        )
        .withColumns(
            {col: F.sum(col).over(preceding_ranges) for col in offset_cols.values()}
        )
        .dropna(subset=list(offset_cols.values()), how="all")
    )
    running_window = (
        Window.partitionBy(group_col, range_col)
        .orderBy(address_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(amount).over(running_window)
        + F.coalesce(F.col(offset_cols[name]), F.lit(0))
        for name, amount in totals.items()
    }
    # Only a range's first group can continue from an earlier range: at most one offset row per range.
    with_offsets = balanced_join(
        staged, stage(range_offsets), [group_col, range_col], find_hot=dict
    )
    return with_offsets.withColumns(sums).drop(
        group_col, address_col, range_col, *offset_cols.values()
    )


def _get_runs_in_read_order(staged: DataFrame, address: Column) -> list[AddressRun]:
    """Return the address runs of a staged table, one per file split, in read order."""
    runs = (
        staged.select(
            address.alias("address"),
            F.input_file_name().alias("file"),
            F.input_file_block_start().alias("split"),
            F.monotonically_increasing_id().alias("turn"),
        )
        .groupBy("file", "split")
        .agg(F.min("turn").alias("turn"), F.min("address"), F.count("*"))
        .drop("file", "split")
    )
    return [
        AddressRun(first_address, size)
        for _, first_address, size in sorted(runs.collect())
    ]
