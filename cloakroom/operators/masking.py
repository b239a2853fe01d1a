"""The mask rule: replace each value with a code, preserving equality between values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.draws import Seed
from cloakroom.functions.names import (
    ROW_ID,
    column,
    make_helper_names,
    quoted,
    make_unique_name,
)
from cloakroom.functions.values import to_text
from cloakroom.operators.dictionaries import CODE, VALUE, Dictionary, build_dictionaries
from cloakroom.operators.joins import (
    rebalance_if_skewed,
    null_safe_join,
    salted_join,
    union_all,
)
from cloakroom.operators.numbering import stage_with_address
from cloakroom.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS

CELL_COLUMNS = ("column_name", "original_value", "de_id_value")

# With more shuffle-joined dictionaries than this, shuffling full rows for each costs more than
# joining the masked columns separately and reassembling the rows once.
_MAX_WHOLE_ROW_SHUFFLES = 2

# Whole-stage codegen emits one Java method for a chain of broadcast joins. At about sixteen joins
# it exceeds the JVM's JIT compilation limit and is interpreted row by row.
_JOINS_PER_METHOD = 6


@dataclass(frozen=True)
class CodedRows:
    """Rows with each masked column's original value, and its code in the column ``codes[name]``.

    The masked table and the mapping are both projections of these rows, so they stay consistent.
    """

    rows: DataFrame
    codes: Mapping[str, str]

    def masked(self) -> DataFrame:
        """Return the rows with every masked column replaced by its code."""
        names = [name for name in self.rows.columns if name not in self.codes.values()]
        return self.rows.select(
            [quoted(self.codes.get(name, name)) for name in names]
        ).toDF(*names)

    def mapping(self, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Return ``row_id``, the ``CELL_COLUMNS`` and any ``extra_cols`` for each masked cell."""
        cells = [
            F.struct(
                F.lit(name).alias("column_name"),
                to_text(column(name), self.rows.schema[name].dataType).alias(
                    "original_value"
                ),
                F.col(code_col).cast("string").alias("de_id_value"),
            )
            for name, code_col in self.codes.items()
        ]
        return self.rows.select(
            ROW_ID, F.inline(F.array(*cells)), *map(quoted, extra_cols)
        )


def mask_columns(
    df: DataFrame, columns: Sequence[str], secret: Seed | None = None
) -> DataFrame:
    """Replace each value of ``columns`` with its dense rank within that column, as a long.

    Codes are consecutive from 1: null first, then NaN, then the values in their type's sort order.
    They reveal that order unless a ``secret`` is given to permute them.
    """
    return _attach_codes_to_source(
        df, build_dictionaries(df, columns, secret=secret)
    ).masked()


def build_mapping(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_id``, ``column_name``, ``original_value`` and ``de_id_value`` for every cell.

    ``df`` must have a ``row_id``. Values are ranked in their native type, then converted to strings.
    """
    cells = df.select(ROW_ID, *map(quoted, columns))
    return _attach_codes_to_source(cells, build_dictionaries(cells, columns)).mapping()


def mask_across_tables(
    tables: Mapping[str, DataFrame], name: str
) -> tuple[dict[str, DataFrame], Dictionary]:
    """Mask the column ``name`` in all tables with a shared dictionary, so they remain joinable."""
    values = union_all(table.select(column(name)) for table in tables.values())
    shared = build_dictionaries(values, [name])
    masked = {
        label: _attach_codes_to_source(table, shared).masked()
        for label, table in tables.items()
    }
    return masked, shared[name]


def attach_codes(df: DataFrame, dictionaries: Mapping[str, Dictionary]) -> CodedRows:
    """Look up the code of every masked cell.

    Dictionaries are broadcast, smallest first, while their total measured size fits the budget.
    The rest use a shuffle join with hot values salted.
    """
    code_cols = make_helper_names("code", dictionaries, df.columns)
    sizes = {name: dictionary.size_bytes for name, dictionary in dictionaries.items()}
    broadcast_cols = select_within_budget(sizes, BROADCAST_BYTES.get(df.sparkSession))
    shuffle_cols = [name for name in dictionaries if name not in broadcast_cols]

    if len(shuffle_cols) > _MAX_WHOLE_ROW_SHUFFLES:
        df = _join_column_by_column(
            df, {name: dictionaries[name] for name in shuffle_cols}, code_cols
        )
    else:
        for name in shuffle_cols:
            df = _join_code(
                df, name, dictionaries[name], code_cols[name], broadcast=False
            )
    for num_joins, name in enumerate(broadcast_cols):
        if num_joins and num_joins % _JOINS_PER_METHOD == 0:
            df = _add_codegen_barrier(df)
        df = _join_code(df, name, dictionaries[name], code_cols[name], broadcast=True)

    missing_error = F.raise_error(
        "a value has no code: the input changed while it was being masked"
    )
    checked_codes = {
        col: F.coalesce(F.col(col), missing_error) for col in code_cols.values()
    }
    return CodedRows(df.withColumns(checked_codes), code_cols)


def _attach_codes_to_source(
    df: DataFrame, dictionaries: Mapping[str, Dictionary]
) -> CodedRows:
    """Attach codes, first rebalancing skewed input partitions if any value needs salting."""
    has_hot_value = any(
        dictionary.has_hot_value for dictionary in dictionaries.values()
    )
    return attach_codes(rebalance_if_skewed(df) if has_hot_value else df, dictionaries)


def select_within_budget(sizes: Mapping[str, float], budget: int) -> list[str]:
    """Select names in ascending order of size while their total fits the budget."""
    names = []
    for name in sorted(sizes, key=sizes.get):
        budget -= sizes[name]
        if budget < 0:
            break
        names.append(name)
    return names


def _add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Break whole-stage codegen with a no-op coalesce that merges no partitions or moves rows."""
    return df.coalesce(2**31 - 1)


def _join_column_by_column(
    df: DataFrame, dictionaries: Mapping[str, Dictionary], code_cols: Mapping[str, str]
) -> DataFrame:
    """Join many large dictionaries while shuffling the full rows only once, by row address."""
    address_col = make_unique_name("address", df.columns)
    result = staged = stage_with_address(df, address_col)
    for name, dictionary in dictionaries.items():
        encoded = _join_code(staged, name, dictionary, code_cols[name], broadcast=False)
        result = result.join(encoded.select(address_col, code_cols[name]), address_col)
    return result.drop(address_col)


def _join_code(
    df: DataFrame, name: str, dictionary: Dictionary, code_col: str, broadcast: bool
) -> DataFrame:
    value_col = make_unique_name("value", df.columns)
    join_keys = [*dictionary.within, value_col]
    entries = dictionary.entries.select(*dictionary.keys, CODE).toDF(
        *join_keys, code_col
    )
    keyed = df.withColumn(
        value_col, column(name).cast(dictionary.entries.schema[VALUE].dataType)
    )
    if broadcast:
        return null_safe_join(keyed, F.broadcast(entries), join_keys).drop(value_col)

    spark = df.sparkSession
    if dictionary.size_bytes / SHUFFLE_PARTITIONS.get(spark) <= BROADCAST_BYTES.get(
        spark
    ):
        # Each dictionary partition fits in memory, so use a hash join to avoid sorting either side.
        entries = entries.hint("shuffle_hash")
    return salted_join(keyed, entries, join_keys, find_hot=dictionary.hot_keys).drop(
        value_col
    )
