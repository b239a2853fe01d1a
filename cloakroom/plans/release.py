"""Apply all rules of a spec to a table."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.errors import DeidConfigError, Fault
from cloakroom.functions.draws import Seed, keyed_digest
from cloakroom.functions.names import ROW_ID, column, make_unique_name
from cloakroom.functions.values import to_text
from cloakroom.operators.joins import Spread
from cloakroom.operators.masking import CELL_COLUMNS, CodedRows
from cloakroom.operators.numbering import number_rows, renumber_within_groups, sort_rows
from cloakroom.operators.ranking import encode_rows
from cloakroom.operators.rules import bucket_columns, remove_columns, shift_dates
from cloakroom.plans.spec import DeidSpec, Rule
from cloakroom.settings import COMPRESSION
from cloakroom.staging import is_plain_scan, stage

logger = logging.getLogger(__name__)


class Release(NamedTuple):
    """A de-identified table and its restricted mapping, which is None if no column is masked."""

    output: DataFrame
    mapping: DataFrame | None

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row: the row id and any ``within`` columns."""
        return [name for name in self.mapping.columns if name not in CELL_COLUMNS]


def deidentify(
    df: DataFrame,
    spec: DeidSpec,
    order_by: Sequence[str] | None = None,
    seed: Seed | None = None,
    within: Sequence[str] = (),
    read_once: bool = False,
) -> Release:
    """De-identify ``df``, preserving its row count and column order and prepending ``row_id``.

    The rules alone do not guarantee anonymity. Codes reveal order and frequency, and an unlisted
    column may leak a protected one. ``cloakroom.risk`` measures both risks.

    Args:
        df: The input. A file source is counted, scanned for its masked columns, then scanned in
            full. Any other source, such as a view, is read only once, into a staged snapshot.
        spec: The rules to apply. They are validated against the schema before any row is read.
        order_by: Sort columns for assigning row ids. Only identical rows should tie.
        seed: Secret seed for the date offsets; anyone who has it can reverse the shift. It makes
            the run deterministic: without ``order_by``, row ids follow a keyed digest of each row.
        within: Pass-through columns that partition the input into separate releases, each with its
            own row ids and codes. These columns are also included in the mapping.
        read_once: Whether each result will be evaluated only once, as in a single write. This can
            avoid staging the rows, at the cost of repeating the code join on every evaluation.
    """
    order_by = list(order_by or ())
    _check_arguments(df, spec, order_by, within)

    sort_by_digest = seed is not None and not order_by
    rows_df, remaining_spec = generalize_columns(
        df, spec, exact=list(spec.bucketed) if sort_by_digest else order_by
    )
    rows_df = rows_df if is_plain_scan(df) else stage(rows_df)
    spread = Spread.of(rows_df)
    in_read_order = is_numbered_in_read_order(order_by, seed, within)
    number_on_encode = in_read_order and read_once
    encoded = encode_rows(rows_df, spec.masked, spread, within, number_on_encode)
    rows_df = encoded.rows
    digest_col = make_unique_name("digest", encoded.rows.columns)
    if sort_by_digest:
        rows_df = rows_df.withColumn(digest_col, _row_digest(rows_df, df.columns, seed))
        order_by = [digest_col]
    rows_df = sort_rows(rows_df, [*within, *order_by], spread.rows).drop(digest_col)
    # Numbering stages the rows, so remove and bucket first to keep raw values out of that copy.
    rows_df = bucket_columns(
        remove_columns(rows_df, remaining_spec.removed), remaining_spec.bucketed
    )
    if not number_on_encode:
        rows_df = number_rows(
            rows_df, keep_order=not in_read_order, compression=COMPRESSION
        )
    rows_df = shift_dates(rows_df, spec.shifted, *spec.shift_range, seed)
    if within:
        # Renumber after shifting, or equal row ids in different releases would share an offset.
        rows_df = renumber_within_groups(
            rows_df, [ROW_ID, *encoded.codes.values()], within
        )
    return build_release(CodedRows(rows_df, encoded.codes), within)


def is_numbered_in_read_order(
    order_by: Sequence[str] | None, seed: Seed | None, within: Sequence[str]
) -> bool:
    """Return whether ``deidentify`` can assign row ids in read order, avoiding an output sort."""
    return not order_by and not within and seed is None


def generalize_columns(
    df: DataFrame, spec: DeidSpec, exact: Sequence[str]
) -> tuple[DataFrame, DeidSpec]:
    """Apply the remove and bucket rules, skipping the columns in ``exact``.

    Returns the result and a spec of the remaining rules. Running this first keeps raw values that
    are never published out of staged copies and shuffles.
    """
    removed = [name for name in spec.removed if name not in exact]
    bucketed = {
        name: width for name, width in spec.bucketed.items() if name not in exact
    }
    remaining_spec = replace(
        spec,
        removed=[name for name in spec.removed if name in exact],
        bucketed={
            name: width for name, width in spec.bucketed.items() if name in exact
        },
    )
    return bucket_columns(remove_columns(df, removed), bucketed), remaining_spec


def build_release(encoded: CodedRows, within: Sequence[str] = ()) -> Release:
    """Build the output and its mapping from rows that already have row ids and codes."""
    return Release(encoded.masked(), encoded.mapping(within) if encoded.codes else None)


def apply_row_rules(
    df: DataFrame, spec: DeidSpec, seed: Seed | None = None, key: str = ROW_ID
) -> DataFrame:
    """Apply the shift, remove and bucket rules, which depend only on the row and its ``key``."""
    shifted_df = shift_dates(df, spec.shifted, *spec.shift_range, seed=seed, key=key)
    return bucket_columns(remove_columns(shifted_df, spec.removed), spec.bucketed)


def _row_digest(df: DataFrame, columns: Sequence[str], seed: Seed) -> Column:
    string_exprs = [to_text(column(name), df.schema[name].dataType) for name in columns]
    return F.unhex(keyed_digest(seed, F.to_json(F.array(*string_exprs))))


def _check_arguments(
    df: DataFrame, spec: DeidSpec, order_by: Sequence[str], within: Sequence[str]
) -> None:
    spec.check(df.schema)
    for name in (*order_by, *within):
        if name not in df.columns:
            raise DeidConfigError(
                Fault.UNKNOWN_COLUMN, f"the input has no column {name!r}"
            )
    for name in within:
        spec.require(name, Rule.NONE)
    if exposed_cols := [
        name for name in order_by if spec.rule_of(name) not in (Rule.MASK, Rule.NONE)
    ]:
        logger.warning(
            "row ids will reveal the order of the protected columns %s", exposed_cols
        )
