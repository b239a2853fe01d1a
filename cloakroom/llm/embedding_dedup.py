"""Cluster near-duplicate embeddings using a random projection forest and connected components.

Identical vectors are deduplicated and counted before indexing. Matching pairs are never shuffled:
each task returns a link count and one edge per vector. A pair that shares several leaves is counted
only in the first of them. A leaf that is too large for one task is compared in tiles.

One task compares all leaves of a small subtree, so a vector assigned to several of them is shuffled
once. Trees are built and searched in passes, with one tree per pass on large tables.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.arrays import expand_ranges, lengths_to_offsets, mark_run_starts
from cloakroom.llm.groups import split_groups, with_component_leaders
from cloakroom.llm.projection_forest import (
    ForestShape,
    assign_leaves,
    normalize_vectors,
)
from cloakroom.llm.steps import durable
from cloakroom.operators.components import merge_roots
from cloakroom.operators.joins import balanced_join, union_all
from cloakroom.operators.numbering import stage_with_address
from cloakroom.staging import RollingStage, stage
from cloakroom.tasks import make_task_function

# Number of vectors on each side of a tile, as a multiple of the leaf size.
_LEAVES_PER_TILE = 2


@durable
def group_near_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    leaf_size: int = 256,
    task_rows: int = 16_384,
    seed: int = 0,
    pass_rows: int = 1 << 20,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding``.

    Candidate pairs are linked if their double-precision cosine similarity reaches ``threshold``.
    The number of trees scales with the input so that a pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. ``n_links`` counts
    directly linked rows, ``component_id`` is the smallest ID in the component, and ``kept`` flags
    the row with that ID. Each task builds and searches a subtree of at most ``task_rows`` vectors.
    Each pass processes as many trees as fit in ``pass_rows`` vectors, and at least one. This bounds
    disk usage without affecting the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different lengths are not linked to each other; duplicate rows are. A row with a null
    ID can be linked, but is kept only if every ID in its component is null. Empty input returns no
    rows, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    valid = df.filter(_is_finite_nonzero(F.col("vector")))
    distinct = valid.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("candidate")
    )
    vectors = stage_with_address(distinct, "node")
    count = max(vectors.count(), 1)
    shape = ForestShape.reaching(recall, threshold, count, leaf_size, task_rows, seed)
    links = _find_links(
        vectors, shape, threshold, trees_per_pass=max(pass_rows // count, 1)
    )

    components = (
        with_component_leaders(
            vectors.select("node", "candidate"), links.select("node", "root")
        )
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(vectors.drop("candidate"), "node")
        .select(
            "vector",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            "leader",
        )
    )
    linked = balanced_join(valid, components, ["vector"]).select(
        "vec_id", "n_links", "leader"
    )
    invalid = df.filter(~_is_finite_nonzero(F.col("vector"))).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return (
        linked.union(invalid)
        .withColumnRenamed("leader", "component_id")
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _find_links(
    vectors: DataFrame, shape: ForestShape, threshold: float, trees_per_pass: int
) -> DataFrame:
    """Return the link count and local component root of each linked vector, per tile."""
    empty_leaves = F.array().cast("array<long>")
    assigned = vectors.select("node", "copies", "vector", empty_leaves.alias("earlier"))
    rolling, pass_results = RollingStage(), []
    for trees in batched(range(shape.trees), trees_per_pass):
        assigned = rolling.advance(
            assigned.join(_places(vectors, shape, trees), "node")
        )
        pass_results.append(stage(_compare_in_leaves(assigned, threshold)))
        assigned = assigned.withColumn(
            "earlier", F.concat("earlier", "places.leaf")
        ).drop("places")
    return union_all(pass_results)


@durable
def _places(vectors: DataFrame, shape: ForestShape, trees: Sequence[int]) -> DataFrame:
    """Return each node's sorted leaf assignments, with the ``bundle`` each leaf is compared in.

    The unsplit leaves of a cell share one bundle. A leaf split into several parts gets its own.
    """
    leaves = stage(assign_leaves(vectors, shape, trees))
    bundle = F.when(F.col("parts") > 1, F.col("leaf")).otherwise(F.col("cell"))
    assignment = F.struct("leaf", bundle.alias("bundle"), "part", "parts")
    return (
        split_groups(leaves, "leaf", "node", _LEAVES_PER_TILE * shape.leaf_size)
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(assignment)).alias("places"))
    )


def _compare_in_leaves(assigned: DataFrame, threshold: float) -> DataFrame:
    """Shuffle each vector once to each of its tiles and compare the vectors within each tile.

    ``leaves`` lists a vector's preceding leaves, followed by the ``own`` leaves in this tile.
    """
    bundles = F.array_distinct(
        F.transform("places", lambda entry: entry.dropFields("leaf"))
    )
    preceding = F.filter("places", lambda entry: entry["bundle"] < F.col("bundle"))[
        "leaf"
    ]
    current = F.filter("places", lambda entry: entry["bundle"] == F.col("bundle"))[
        "leaf"
    ]
    return (
        assigned.select("*", F.inline(bundles))
        .withColumns(
            {"leaves": F.concat("earlier", preceding, current), "own": F.size(current)}
        )
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "facing"), "high": F.greatest("part", "facing")}
        )
        .drop("earlier", "places", "parts", "facing")
        .groupBy("bundle", "low", "high")
        .applyInArrow(
            make_task_function(_compare_tile, threshold),
            "node long, links long, root long",
        )
    )


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    nodes, copies = (tile[name].to_numpy() for name in ("node", "copies"))
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for src, dst in _iter_new_links(threshold, tile):
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        roots = merge_roots(roots, src, dst)
    return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
        degrees > 0
    )


def _iter_new_links(
    threshold: float, tile: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the near-duplicate row pairs in each leaf, skipping pairs that share an earlier one."""
    low, high = (tile[name][0].as_py() for name in ("low", "high"))
    part, leaf_counts = (tile[name].to_numpy() for name in ("part", "own"))
    unit_vectors = normalize_vectors(tile["vector"].combine_chunks())
    leaf_ids = pc.list_flatten(tile["leaves"]).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(tile["leaves"]).to_numpy())
    row_idx, pos = expand_ranges(offsets[1:] - leaf_counts, leaf_counts)
    order = np.argsort(leaf_ids[pos])
    for entries in np.split(
        order, np.flatnonzero(mark_run_starts(leaf_ids[pos[order]]))[1:]
    ):
        members = row_idx[entries]
        left = np.flatnonzero(part[members] == low)
        right = np.flatnonzero(part[members] == high)
        is_similar = (
            unit_vectors[members[left]] @ unit_vectors[members[right]].T >= threshold
        )
        src, dst = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
        if len(src):
            src, dst = left[src], right[dst]
            member_idx, prev_pos = expand_ranges(
                offsets[members], pos[entries] - offsets[members]
            )
            is_new = ~_have_common_leaf(member_idx, leaf_ids[prev_pos], src, dst)
            yield members[src[is_new]], members[dst[is_new]]


def _have_common_leaf(
    member_idx: np.ndarray, leaf_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that share a leaf, given parallel arrays of members and leaf IDs."""
    is_paired = np.zeros(1 + max(member_idx.max(initial=0), src.max(), dst.max()), bool)
    is_paired[src] = is_paired[dst] = True
    dense_idx = np.cumsum(is_paired) - 1
    entry_mask = is_paired[member_idx]
    unique_leaves, inverse = np.unique(leaf_ids[entry_mask], return_inverse=True)
    membership = np.zeros((is_paired.sum(), len(unique_leaves)), np.float32)
    membership[dense_idx[member_idx[entry_mask]], inverse] = 1
    return (membership @ membership.T)[dense_idx[src], dense_idx[dst]] > 0
