"""Reconcile a new release against its input before delivery.

Most checks compare two sides that must contain the same values in any order, such as a bucketed
column and its bucketed input. Each side is aggregated to a row count and a checksum, so the tables
are never joined. Codes are recomputed by ranking the input. Date offsets are inferred by matching
rows on their shift-invariant values. Neither the seed nor the row order is needed.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloakroom.functions.dates import MICROS_PER_DAY, epoch_micros
from cloakroom.functions.names import ROW_ID, column
from cloakroom.functions.values import to_text
from cloakroom.operators.dictionaries import build_dictionaries
from cloakroom.operators.joins import union_all
from cloakroom.operators.masking import CodedRows, attach_codes
from cloakroom.operators.rules import bucket_columns, remove_columns
from cloakroom.plans.release import Release
from cloakroom.plans.spec import UNRANKED_TYPES, DeidSpec, Rule

# Check names for unmasked columns, by rule.
_CHECK_NAMES = {
    Rule.SHIFT: "in_tandem",
    Rule.REMOVE: "blank",
    Rule.BUCKET: "rounded",
    Rule.NONE: "unchanged",
}

# Identical offsets fail the check if the probability that they occur by chance is below this.
_FALSE_POSITIVE_RATE = 1e-4


class _Table(Enum):
    INPUT = auto()
    OUTPUT = auto()
    MAPPING = auto()
    NUMBERS = auto()


class _CheckSide(NamedTuple):
    """One side of a check: the ``values`` to hash per row of a table or of a column's mapping."""

    column_name: str | None
    check_name: str
    table: _Table
    values: Sequence[Column]


def reconcile(source: DataFrame, release: Release, spec: DeidSpec) -> DataFrame:
    """Return ``column_name``, ``check_name``, ``row_count`` and ``passed`` for every check.

    The checks are:

    - ``numbered``: the row ids are 1..N for N input rows.
    - ``unchanged``, ``blank``, ``rounded``: a column matches the input with its rule applied.
    - ``in_tandem``: shifting preserved the time of day and the intervals to the row's other dates.
    - ``originals_mapped``, ``codes_mapped``: the mapping has every input value and output code.
    - ``ranked``: the mapping pairs each original value with its dense rank in the input.
    - ``rows_together`` (table-level): codes and all other values stayed in their rows.
    - ``offsets_in_range``, ``offsets_vary`` (table-level): date offsets are within the shift range
      and not all identical. Rows that differ only in their dates are checked as a group.

    The release must be a single release, with no rows added or erased since it was built.
    A failed check does not identify the invalid rows; ``audit_release`` does that for a mapping.
    """
    spec.check(source.schema)
    expected = bucket_columns(remove_columns(source, spec.removed), spec.bucketed)
    coded = attach_codes(expected, build_dictionaries(source, spec.masked))
    tables = {
        _Table.INPUT: coded.rows,
        _Table.OUTPUT: release.output,
        _Table.MAPPING: release.mapping,
        _Table.NUMBERS: source.sparkSession.range(1, source.count() + 1).toDF(ROW_ID),
    }
    sides_by_table = defaultdict(list)
    for side in _build_check_sides(coded, spec):
        sides_by_table[side.table].append(side)
    totals = union_all(
        _compute_totals(tables[table], sides) for table, sides in sides_by_table.items()
    )
    checks = totals.groupBy("column_name", "check_name").agg(
        F.max("total.rows").alias("row_count"),
        (F.min("total") == F.max("total")).alias("passed"),
    )
    if not spec.shifted:
        return checks
    return union_all([checks, _check_offsets(coded.masked(), release.output, spec)])


def _build_check_sides(coded: CodedRows, spec: DeidSpec) -> Iterator[_CheckSide]:
    row_id = F.col(ROW_ID)
    schema = coded.rows.drop(*coded.codes.values()).schema
    for table in (_Table.NUMBERS, _Table.OUTPUT):
        yield _CheckSide(ROW_ID, "numbered", table, [row_id])

    invariants = {
        name: _shift_invariant_value(name, schema, spec)
        for name in schema.names
        if name not in spec.masked
    }
    for table, code_cols in (
        (_Table.INPUT, coded.codes.values()),
        (_Table.OUTPUT, coded.codes),
    ):
        yield _CheckSide(
            None,
            "rows_together",
            table,
            [*invariants.values(), *map(column, code_cols)],
        )
        for name, value in invariants.items():
            yield _CheckSide(name, _CHECK_NAMES[spec.rule_of(name)], table, [value])

    for name in spec.masked:
        original = to_text(column(name), schema[name].dataType)
        yield _CheckSide(name, "originals_mapped", _Table.INPUT, [original])
        yield _CheckSide(
            name, "originals_mapped", _Table.MAPPING, [F.col("original_value")]
        )
        yield _CheckSide(
            name, "codes_mapped", _Table.OUTPUT, [row_id, column(name).cast("string")]
        )
        yield _CheckSide(
            name, "codes_mapped", _Table.MAPPING, [row_id, F.col("de_id_value")]
        )
        rank = F.col(coded.codes[name]).cast("string")
        yield _CheckSide(name, "ranked", _Table.INPUT, [original, rank])
        yield _CheckSide(
            name,
            "ranked",
            _Table.MAPPING,
            [F.col("original_value"), F.col("de_id_value")],
        )


def _check_offsets(
    unshifted: DataFrame, output: DataFrame, spec: DeidSpec
) -> DataFrame:
    """Check the offsets of the min, max and mean day, grouping rows by shift-invariant values."""
    schema, (lo, hi) = unshifted.schema, sorted(spec.shift_range)
    invariants = [_shift_invariant_value(name, schema, spec) for name in schema.names]
    anchor_micros = F.coalesce(*_shifted_columns_as_micros(schema, spec).values())
    midnight_micros = anchor_micros - F.pmod(anchor_micros, F.lit(MICROS_PER_DAY))
    epoch_day = F.call_function("div", midnight_micros, F.lit(MICROS_PER_DAY))
    days = union_all(
        df.select(_digest(invariants).alias("likeness"), epoch_day.alias(side))
        for side, df in (("before", unshifted), ("after", output))
    )
    min_max_offsets = [
        agg_func("after") - agg_func("before") for agg_func in (F.min, F.max)
    ]
    mean_offset = F.try_divide(F.sum("after") - F.sum("before"), F.count("before"))
    counts_match = F.count("before") == F.count("after")
    groups = days.groupBy("likeness").agg(
        F.count("before").alias("rows"),
        F.when(counts_match, F.array(*min_max_offsets, mean_offset)).alias("moves"),
    )
    min_offset = F.min(F.array_min("moves"))
    max_offset = F.max(F.array_max("moves"))
    too_few_groups = F.count(F.array_min("moves")) < 1 - math.log(
        _FALSE_POSITIVE_RATE, max(hi - lo, 2)
    )
    checks = {
        "offsets_in_range": F.coalesce(
            (min_offset >= lo) & (max_offset <= hi), F.lit(True)
        ),
        "offsets_vary": F.lit(lo == hi) | too_few_groups | (min_offset < max_offset),
    }
    passed = F.map_from_arrays(F.lit(list(checks)), F.array(*checks.values()))
    summary = groups.agg(
        F.zeroifnull(F.sum("rows")).alias("row_count"), passed.alias("passed")
    )
    return summary.select(
        "row_count", F.explode("passed").alias("check_name", "passed")
    )


def _shift_invariant_value(name: str, schema: StructType, spec: DeidSpec) -> Column:
    """Return a column's value in a form that date shifting does not change.

    A shifted column becomes the microseconds since midnight of the row's first non-null shifted date.
    """
    if name not in spec.shifted:
        is_nested = isinstance(schema[name].dataType, UNRANKED_TYPES)
        return column(name).cast("string") if is_nested else column(name)
    micros_by_col = _shifted_columns_as_micros(schema, spec)
    anchor_micros = F.coalesce(*micros_by_col.values())
    return (
        micros_by_col[name]
        - anchor_micros
        + F.pmod(anchor_micros, F.lit(MICROS_PER_DAY))
    )


def _shifted_columns_as_micros(schema: StructType, spec: DeidSpec) -> dict[str, Column]:
    return {
        name: epoch_micros(column(name), schema[name].dataType) for name in spec.shifted
    }


def _digest(values: Sequence[Column]) -> Column:
    """Hash the values together with their null flags, because ``xxhash64`` skips nulls."""
    return F.xxhash64(F.lit(0), *values, *[value.isNull() for value in values])


def _compute_totals(df: DataFrame, sides: Iterable[_CheckSide]) -> DataFrame:
    totals = []
    for side in sides:
        is_mapping = side.table is _Table.MAPPING
        row_filter = (
            F.col("column_name") == side.column_name if is_mapping else F.lit(True)
        )
        checksum = F.sum(
            F.when(row_filter, _digest(side.values)).cast("decimal(28, 0)")
        )
        totals.append(
            F.struct(
                F.lit(side.column_name).cast("string").alias("column_name"),
                F.lit(side.check_name).alias("check_name"),
                F.struct(
                    F.count_if(row_filter).alias("rows"), checksum.alias("sum")
                ).alias("total"),
            )
        )
    return df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))
