"""Build a forest of random-projection spill trees (Dasgupta and Sinha, 2013) on Spark.

Each level of each tree has a random direction. A node is split at the median of its vectors'
projections onto that direction, and vectors within a margin of the split spill into both children.
Large nodes are split by Spark, one level per pass. Once a node is small enough, a single task
builds its subtree.

Splitting a dense cluster would replicate most of it to both children, so the split is skipped and
the next direction is tried. Such a cluster ends up in a single leaf, regardless of its size.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.arrays import hash_pairs
from cloakroom.operators.joins import balanced_join, union_all
from cloakroom.staging import RollingStage, stage
from cloakroom.tasks import make_task_function

# Spill margin on each side of a split, as a fraction of the distance at the similarity threshold.
_SPILL_FACTOR = 0.28

# Lower quantile, median and upper quantile. A split requires the outer two to be outside the margin.
_QUANTILES = (0.35, 0.5, 0.65)


@dataclass(frozen=True)
class ForestShape:
    trees: int
    levels: int
    margin: float
    leaf_size: int
    task_rows: int
    seed: int

    @classmethod
    def reaching(
        cls,
        recall: float,
        threshold: float,
        num_vectors: int,
        leaf_size: int,
        task_rows: int,
        seed: int,
    ) -> "ForestShape":
        """Size the forest so that a pair at ``threshold`` shares a leaf with probability ``recall``.

        The estimate assumes uniformly distributed vectors, whose projections are standard normal.
        """
        normal = NormalDist()
        distance = math.sqrt(2 - 2 * threshold)
        margin = _SPILL_FACTOR * distance
        expected_excess = normal.pdf(
            2 * _SPILL_FACTOR
        ) - 2 * _SPILL_FACTOR * normal.cdf(-2 * _SPILL_FACTOR)
        split_miss_prob = 2 * normal.pdf(0) * distance * expected_excess
        depth = max(
            1,
            math.ceil(
                math.log(max(num_vectors, 1) / leaf_size, 1 / normal.cdf(margin))
            ),
        )
        tree_miss_prob = max(1 - (1 - split_miss_prob) ** depth, 0.01)
        num_trees = math.ceil(math.log(1 - recall, tree_miss_prob))
        return cls(num_trees, 2 * depth + 2, margin, leaf_size, task_rows, seed)


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into a float64 matrix."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assign_leaves(
    vectors: DataFrame, shape: ForestShape, trees: Sequence[int]
) -> DataFrame:
    """Build the given ``trees`` and return ``node`` and ``leaf`` for each leaf a ``vector`` is in.

    ``cell`` identifies the leaf's subtree. A cell fits in one task unless it is a single leaf.
    """
    project = make_task_function(_project_vectors, shape, trees)
    rolling_stage = RollingStage()
    pending_df = rolling_stage.advance(
        vectors.select("node", "vector").mapInArrow(
            project, "node long, cell long, projections array<float>"
        )
    )
    small_cell_dfs = []
    for _ in range(shape.levels):
        splits_df = _find_large_cell_splits(pending_df, shape)
        if splits_df.isEmpty():
            small_cell_dfs.append(pending_df)
            pending_df = pending_df.limit(0)
            break
        small_cell_dfs.append(
            stage(balanced_join(pending_df, splits_df, ["cell"], "left_anti"))
        )
        pending_df = rolling_stage.advance(
            _assign_child_cells(
                balanced_join(pending_df, splits_df, ["cell"], "inner"), shape.margin
            )
        )

    build_subtree = make_task_function(_build_cell_subtree, shape)
    schema = "node long, leaf long, cell long"
    leaves_df = (
        union_all(small_cell_dfs).groupBy("cell").applyInArrow(build_subtree, schema)
    )
    return leaves_df.union(
        pending_df.select("node", F.col("cell").alias("leaf"), "cell")
    )


def _find_large_cell_splits(rows: DataFrame, shape: ForestShape) -> DataFrame:
    """Return cells too large for one task, with their split point ``cut`` (null if too dense)."""
    quantiles = F.percentile_approx(F.col("projections")[0], list(_QUANTILES), 1000)
    low, median, high = (F.col("quantiles")[i] for i in range(len(_QUANTILES)))
    should_split = (median - low > shape.margin) & (high - median > shape.margin)
    return stage(
        rows.groupBy("cell")
        .agg(F.count("*").alias("size"), quantiles.alias("quantiles"))
        .filter(F.col("size") > shape.task_rows)
        .select("cell", F.when(should_split, median).alias("cut"))
    )


def _assign_child_cells(rows: DataFrame, margin: float) -> DataFrame:
    signed_distance = F.col("projections")[0] - F.col("cut")
    sides = (
        F.when(F.abs(signed_distance) <= margin, F.lit([0, 1]))
        .when(signed_distance > 0, F.lit([1]))
        .otherwise(F.lit([0]))
    )
    return rows.withColumn("side", F.explode(sides)).select(
        "node",
        F.xxhash64("cell", "side").alias("cell"),
        F.slice("projections", 2, F.size("projections")).alias("projections"),
    )


def _project_vectors(
    shape: ForestShape, trees: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Project each vector and assign it to each tree's root. Each dimension has separate roots."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            unit_vectors = normalize_vectors(dim_batch["vector"])
            offsets = np.arange(len(dim_batch) + 1, dtype=np.int32) * shape.levels
            for tree in trees:
                rng = np.random.default_rng([shape.seed, tree, dim])
                projections = (
                    unit_vectors @ rng.standard_normal((dim, shape.levels))
                ).astype(np.float32)
                yield pa.record_batch(
                    {
                        "node": dim_batch["node"],
                        "cell": np.full(len(dim_batch), rng.integers(2**63)),
                        "projections": pa.ListArray.from_arrays(
                            offsets, projections.ravel()
                        ),
                    }
                )


def _build_cell_subtree(shape: ForestShape, rows: pa.Table) -> pa.Table:
    projections = pc.list_flatten(rows["projections"]).to_numpy().reshape(len(rows), -1)
    leaves = [np.arange(len(rows))]
    for level_projections in projections.T:
        leaves = [
            child
            for indices in leaves
            for child in _split_node(indices, level_projections, shape)
        ]
    leaf_indices = np.repeat(
        np.arange(len(leaves)), [len(indices) for indices in leaves]
    )
    leaf_ids = hash_pairs(rows["cell"][:1].to_numpy(), leaf_indices).astype(np.int64)
    leaf_rows = rows.select(["node", "cell"]).take(np.concatenate(leaves))
    return leaf_rows.add_column(1, "leaf", pa.array(leaf_ids))


def _split_node(
    indices: np.ndarray, projections: np.ndarray, shape: ForestShape
) -> list[np.ndarray]:
    if len(indices) <= shape.leaf_size:
        return [indices]
    projections = projections[indices]
    low, median, high = np.quantile(projections, _QUANTILES)
    if min(median - low, high - median) <= shape.margin:
        return [indices]
    return [
        indices[projections <= median + shape.margin],
        indices[projections >= median - shape.margin],
    ]
