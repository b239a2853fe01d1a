"""Mask high-cardinality columns that are too large to broadcast, without shuffling full rows.

These columns need no dictionary. Only their values and row addresses are sorted, once. The ranks
are then staged with the same bucketing as the rows and attached with a bucketed join on address.
Row ids can be attached the same way, so the full rows are staged only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloakroom.functions.names import (
    ROW_ID,
    make_helper_names,
    quoted,
    make_unique_name,
)
from cloakroom.functions.values import sort_keys
from cloakroom.operators.dictionaries import (
    ENTRY_BYTES,
    build_dictionaries,
    estimate_entry_bytes,
)
from cloakroom.operators.joins import (
    Spread,
    rebalance_if_skewed,
    hot_keys,
    is_hot_key,
    null_safe_join,
    union_all,
)
from cloakroom.operators.masking import CodedRows, attach_codes, select_within_budget
from cloakroom.operators.numbering import (
    AddressRun,
    number_rows,
    get_range_id,
    addresses_to_positions,
)
from cloakroom.settings import BROADCAST_BYTES, COMPRESSION
from cloakroom.staging import stage_in_buckets

# One task sorts a bucket for the join and again for the write, so two copies should fit in memory.
_BUCKET_ROWS = 1_000_000

# Each task writes one file per bucket, so cap the bucket count and let buckets grow instead.
_MAX_BUCKETS = 512

# If this setting is disabled, Spark shuffles buckets to join them, which loses their order.
_BUCKETING_CONF = "spark.sql.sources.bucketing.enabled"


def encode_rows(
    df: DataFrame,
    columns: Sequence[str],
    partition_stats: Spread,
    within: Sequence[str] = (),
    with_row_id: bool = False,
) -> CodedRows:
    """Encode ``columns`` with the same codes that ``build_dictionaries`` would assign.

    ``df`` must be deterministic across reads. If ``with_row_id`` is set, also prepend a stable
    ``row_id`` that ascends in the result's read order.
    """
    large_cols = (
        []
        if within
        else _find_non_broadcastable_columns(df, columns, partition_stats.rows)
    )
    dictionaries = build_dictionaries(
        df, [name for name in columns if name not in large_cols], within
    )
    use_bucketed_ids = (
        with_row_id
        and large_cols
        and df.sparkSession.conf.get(_BUCKETING_CONF).lower() == "true"
    )
    # A dictionary join may shuffle, which must not happen after row ids are assigned.
    pre_encoded = attach_codes(
        rebalance_if_skewed(df, partition_stats),
        dictionaries if use_bucketed_ids else {},
    )
    df = pre_encoded.rows
    rank_cols = make_helper_names("rank", large_cols, pre_encoded.rows.columns)
    if large_cols:
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_buckets = min(
            max(cores, partition_stats.rows // _BUCKET_ROWS), _MAX_BUCKETS
        )
        address_col = make_unique_name("address", df.columns)
        with_address = df.withColumn(address_col, F.monotonically_increasing_id())
        df = staged = stage_in_buckets(with_address, address_col, num_buckets)
        if use_bucketed_ids:
            df = _join_row_id(staged, address_col, num_buckets)
        for name, rank_col in rank_cols.items():
            df = _join_rank(
                df,
                staged,
                sort_keys(df.schema, [name]),
                rank_col,
                address_col,
                num_buckets,
            )
        df = df.drop(address_col)
    post_encoded = attach_codes(df, {} if use_bucketed_ids else dictionaries)
    df = post_encoded.rows
    code_cols = {**rank_cols, **pre_encoded.codes, **post_encoded.codes}
    if with_row_id and not use_bucketed_ids:
        df = number_rows(df, keep_order=False, compression=COMPRESSION)
    return CodedRows(df, {name: code_cols[name] for name in columns})


def _find_non_broadcastable_columns(
    df: DataFrame, columns: Sequence[str], row_count: int
) -> list[str]:
    """Estimate which dictionaries exceed the broadcast budget. Misestimates never affect codes."""
    budget = BROADCAST_BYTES.get(df.sparkSession)
    if row_count * len(columns) * ENTRY_BYTES <= budget:
        return []
    sizes = [
        F.approx_count_distinct(F.xxhash64(*sort_keys(df.schema, [name])))
        * F.avg(estimate_entry_bytes(StructType([df.schema[name]])))
        for name in columns
    ]
    broadcast_cols = select_within_budget(
        dict(zip(columns, df.agg(*sizes).first(), strict=True)), budget
    )
    return [name for name in columns if name not in broadcast_cols]


def _join_row_id(staged: DataFrame, address_col: str, num_buckets: int) -> DataFrame:
    """Assign row ids to ``staged`` bucket by bucket, restaging only the addresses."""
    # Addresses are already unique; distinct() forces each task to read one whole bucket.
    sorted_addresses = (
        staged.select(address_col).distinct().sortWithinPartitions(address_col)
    )
    sparse_ids = sorted_addresses.withColumn(ROW_ID, F.monotonically_increasing_id())
    row_ids = _stage_positions(sparse_ids, ROW_ID, address_col, num_buckets)
    numbered = staged.join(row_ids.hint("merge"), address_col, "left")
    return numbered.select(ROW_ID, *map(quoted, staged.columns))


def _stage_positions(
    df: DataFrame, id_col: str, address_col: str, num_buckets: int
) -> DataFrame:
    """Stage ``df`` bucketed by address and make the increasing ids in ``id_col`` consecutive."""
    staged = stage_in_buckets(df, address_col, num_buckets)
    sparse_id = F.col(id_col)
    bounds = (
        staged.groupBy(get_range_id(sparse_id))
        .agg(F.min(sparse_id), F.max(sparse_id))
        .collect()
    )
    return addresses_to_positions(
        staged,
        id_col,
        sorted(AddressRun(low, high - low + 1) for _, low, high in bounds),
    )


def _join_rank(
    df: DataFrame,
    staged: DataFrame,
    order_by: Sequence[Column],
    rank_col: str,
    address_col: str,
    num_buckets: int,
) -> DataFrame:
    """Compute the dense rank of ``staged`` by ``order_by`` and join it to ``df`` as ``rank_col``.

    Each hot value is sorted as a single row without an address, and its rank is broadcast.
    """
    keys = {
        make_unique_name(f"order{index}", df.columns): key
        for index, key in enumerate(order_by)
    }
    key_cols, rank = list(keys), F.col(rank_col)
    cells = staged.withColumns(keys).select(address_col, *key_cols)
    if hot_counts := hot_keys(cells, key_cols):
        hot_values = (
            cells.filter(is_hot_key(key_cols, hot_counts)).select(key_cols).distinct()
        )
        cells = union_all([cells.filter(~is_hot_key(key_cols, hot_counts)), hot_values])

    # The groupBy and sort reuse the range partitioning, so the cells are shuffled only once.
    ranked = (
        cells.repartitionByRange(num_buckets, *key_cols)
        .groupBy(key_cols)
        .agg(F.collect_list(address_col).alias(address_col))
        .sort(key_cols)
        .withColumn(rank_col, F.monotonically_increasing_id())
        .withColumn(address_col, F.explode_outer(address_col))
        .withColumns(
            {
                name: F.when(F.col(address_col).isNull(), F.col(name))
                for name in key_cols
            }
        )
    )
    ranked = _stage_positions(ranked, rank_col, address_col, num_buckets)

    df = df.join(
        ranked.select(address_col, rank_col).hint("merge"), address_col, "left"
    )
    if not hot_counts:
        return df
    hot_rank_col = make_unique_name("hot_rank", df.columns)
    hot_ranks = ranked.filter(F.col(address_col).isNull()).select(
        *key_cols, rank.alias(hot_rank_col)
    )
    df = null_safe_join(df.withColumns(keys), F.broadcast(hot_ranks), key_cols)
    return df.withColumn(rank_col, F.coalesce(rank, F.col(hot_rank_col))).drop(
        *key_cols, hot_rank_col
    )
