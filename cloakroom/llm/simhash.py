"""Group near-duplicate documents using SimHash fingerprints indexed in sharded BK-trees.

A fingerprint is split into blocks, of which at most ``max_distance`` can differ in a near duplicate
(Manku et al., "Detecting near-duplicates for web crawling", 2007). Each combination of the
remaining blocks is the key of one tree, so a lookup probes only a few small trees with no loss of
recall. Trees are built and searched in shards. They are joined to the queries by broadcast if their
measured size allows it, and by a shuffle join otherwise.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.functions.names import column, make_helper_names
from cloakroom.llm.bk_tree import Forest
from cloakroom.llm.corpus import (
    IDENTITY_COLUMNS,
    MISSING_ID,
    select_keyed_texts,
    identity,
)
from cloakroom.llm.groups import split_groups, with_component_leaders
from cloakroom.llm.steps import apply_arrow_udf, durable
from cloakroom.operators.components import merge_roots
from cloakroom.operators.joins import balanced_join
from cloakroom.staging import stage
from cloakroom.tasks import make_task_function

_BITS = 64

# Keys are lengthened until the expected tree size is at most _EXPECTED_TREE_SIZE, provided that
# each fingerprint is indexed in at most _MAX_TREES_PER_FINGERPRINT trees.
_EXPECTED_TREE_SIZE = 64
_MAX_TREES_PER_FINGERPRINT = 40


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a signed long.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Each shingle, including
    duplicates, is joined by spaces and hashed with XXH64 (seed 42). A bit is set if it is set in
    more than half of the hashes. Text with fewer than ``shingle_words`` words forms one shingle.
    Text that is null or has no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")
    return apply_arrow_udf(
        _fingerprints, "long", shingle_words, data=text.cast("binary")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Each task processes about ``shard_size`` fingerprints at
    a time; this setting does not affect the result.

    Null and empty texts have fingerprint zero and are matched normally. Long texts are not
    truncated. Rows with a null id are matched too, and ``component_id`` is null only if every id in
    the component is null. Duplicate rows are preserved, and sharing an id does not link rows. Empty
    input yields no rows, and other columns are ignored.
    """
    return _members(
        select_keyed_texts(docs), shingle_words, max_distance, shard_size
    ).select(
        F.nullif("doc_key", F.lit(MISSING_ID)).alias("doc_id"),
        F.col("node").alias("fingerprint"),
        F.nullif("leader.doc_key", F.lit(MISSING_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 4096,
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``group_near_duplicates``.

    Null ids sort last. Ties are broken by text hash, then by the other columns, and identical rows
    are deduplicated. All columns pass through.
    """
    components_df = _members(
        select_keyed_texts(docs), shingle_words, max_distance, shard_size
    )
    *key_cols, row_number_col = make_helper_names(
        "identity", [*IDENTITY_COLUMNS, "turn"], docs.columns
    ).values()
    leaders_df = (
        components_df.filter(F.col("leader") == F.struct(*IDENTITY_COLUMNS))
        .select(IDENTITY_COLUMNS)
        .toDF(*key_cols)
    )
    tiebreaker = F.to_json(
        F.struct(*[column(name) for name in docs.columns if name != "text"])
    )
    return (
        docs.withColumns(dict(zip(key_cols, identity().values(), strict=True)))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(*key_cols).orderBy(tiebreaker)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(leaders_df.distinct(), key_cols, "left_semi")
        .drop(*key_cols, row_number_col)
    )


def build_key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bitmasks such that fingerprints within ``max_distance`` match under at least one."""
    num_blocks = max_distance + 1
    while (
        num_fingerprints >> (_BITS * (num_blocks - max_distance) // num_blocks)
        > _EXPECTED_TREE_SIZE
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TREES_PER_FINGERPRINT
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    key_masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(key_masks, np.uint64).astype(np.int64).tolist()


def link_fingerprints(
    nodes: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return enough edges to connect all near matches among the distinct ``node`` fingerprints."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"the distance must be from 0 to {_BITS - 1}, not {max_distance}"
        )
    num_fingerprints = nodes.count()
    masks = build_key_masks(num_fingerprints, max_distance)
    keys = [F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks]
    entries = nodes.select("node", F.explode(F.array(*keys)).alias("key"))

    # Small trees share a shard. Each large tree gets its own shard and is built in several parts.
    shared_shard = F.pmod("key", F.lit(num_fingerprints * len(masks) // shard_size + 1))
    schema = "shard long, part long, keys array<long>, fingerprints array<long>, edges array<long>"
    trees_df = stage(
        split_groups(entries, "key", "node", shard_size)
        .withColumn(
            "shard", F.when(F.col("parts") > 1, F.col("key")).otherwise(shared_shard)
        )
        .groupBy("shard", "part")
        .applyInArrow(make_task_function(_build_shard), schema)
    )
    queries_df = trees_df.select(
        "shard",
        F.explode(F.sequence(F.lit(0), "part")).alias("part"),
        F.col("keys").alias("sought_keys"),
        F.col("fingerprints").alias("sought"),
    )
    joined_df = balanced_join(
        queries_df, trees_df, ["shard", "part"], "inner", find_hot=dict
    )
    return joined_df.mapInArrow(
        make_task_function(_search_shards, max_distance), "one long, other long"
    )


@durable
def _members(
    texts: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's ``IDENTITY_COLUMNS``, fingerprint (``node``) and component ``leader``."""
    fingerprints_df = stage(
        texts.select(
            *IDENTITY_COLUMNS, simhash(F.col("text"), shingle_words).alias("node")
        )
    )
    nodes = stage(
        fingerprints_df.groupBy("node").agg(
            F.min(F.struct(*IDENTITY_COLUMNS)).alias("candidate")
        )
    )
    edges = stage(link_fingerprints(nodes, max_distance, shard_size))
    return balanced_join(
        fingerprints_df,
        with_component_leaders(nodes, edges).select("node", "leader"),
        ["node"],
    )


def _fingerprints(shingle_words: int, batch: pa.RecordBatch) -> pa.Array:
    texts = batch["data"].to_numpy(zero_copy_only=False)
    return pa.array(
        [_fingerprint_text(text or b"", shingle_words) for text in texts], pa.int64()
    )


def _fingerprint_text(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _build_shard(entries: pa.Table) -> pa.Table:
    forest = Forest.build(entries["key"].to_numpy(), entries["node"].to_numpy())
    arrays = {name: [values] for name, values in forest._asdict().items()}
    return pa.table(
        {"shard": entries["shard"][:1], "part": entries["part"][:1], **arrays}
    )


def _search_shards(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each shard and reduce the matches to one edge per non-root fingerprint."""
    for batch in batches:
        list_columns = batch.select([*Forest._fields, "sought_keys", "sought"]).columns
        for row in range(len(batch)):
            *arrays, query_keys, query_fingerprints = (
                values[row].values.to_numpy() for values in list_columns
            )
            forest = Forest(*arrays)
            nodes, node_indices = np.unique(
                np.append(query_fingerprints, forest.fingerprints), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for query_indices, match_indices in forest.search(
                query_keys, query_fingerprints, radius
            ):
                roots = merge_roots(
                    roots,
                    node_indices[query_indices],
                    node_indices[len(query_fingerprints) + match_indices],
                )
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"one": nodes[is_non_root], "other": nodes[roots][is_non_root]}
            )
