"""Connected components over links between ids, to resolve which ids belong to the same person.

This is the alternating large-star and small-star method of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with path length,
and it never collects a node's neighbours in a single task.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.operators.joins import balanced_join, hot_keys_of_counts
from cloakroom.operators.masking import mask_columns
from cloakroom.settings import GROUP_ROWS_PER_TASK
from cloakroom.staging import RollingStage, stage
from cloakroom.tasks import make_task_function


def find_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked id (``child``) to the smallest id in its component (``parent``).

    The root itself has no row. Links with a null endpoint are ignored.
    """
    edges = links.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("child"),
        F.least(src_col, dst_col).alias("parent"),
    )
    state = RollingStage()
    edges = state.advance(_compress_paths_locally(edges))
    while not _is_star_forest(edges):
        edges = state.advance(_large_star(edges))
        edges = state.advance(_compress_paths_locally(_small_star(edges)))
    return edges


def build_person_dictionary(df: DataFrame, id_col: str, roots: DataFrame) -> DataFrame:
    """Return each distinct id of a column with its ``person_id``, ``id_count`` and ``person_code``.

    ``person_id`` is the person's smallest id, and ``person_code`` is its dense rank. Null is
    treated as one person with an ``id_count`` of 0.
    """
    component_sizes = stage(
        roots.groupBy(F.col("parent").alias("person_id")).agg(
            (F.count("*") + 1).alias("id_count")
        )
    )
    ids = (
        df.select(id_col)
        .distinct()
        .join(roots, F.col(id_col) == F.col("child"), "left")
        .select(id_col, F.coalesce("parent", id_col).alias("person_id"))
    )
    find_hot = partial(
        hot_keys_of_counts, component_sizes, ["person_id"], F.col("id_count")
    )
    people = balanced_join(
        ids, component_sizes, ["person_id"], find_hot=find_hot
    ).withColumns(
        {
            "id_count": F.coalesce("id_count", F.col(id_col).isNotNull().cast("long")),
            "person_code": F.col("person_id"),
        }
    )
    return mask_columns(stage(people), ["person_code"])


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a local union-find array that maps nodes 0..n-1 to their component's min."""
    roots = roots.copy()
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _find_min_parents(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("child")
        .agg(F.min("parent").alias("lowest"))
        .toDF(node_col, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every child to the minimum parent of its parent."""
    joined = balanced_join(edges, _find_min_parents(edges, "parent"), ["parent"])
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every child, and each of its other parents, to its minimum parent."""
    joined = balanced_join(edges, _find_min_parents(edges, "child"), ["child"])
    child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("child"), F.col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has a single parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("child", "parent")).alias("end", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()


def _compress_paths_locally(edges: DataFrame) -> DataFrame:
    """Compress paths within bounded chunks of each partition to reduce the number of iterations."""
    flatten = make_task_function(
        _flatten_chunks, GROUP_ROWS_PER_TASK.get(edges.sparkSession)
    )
    return edges.mapInArrow(flatten, edges.schema).distinct()


def _flatten_chunks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending = None
    for batch in batches:
        pending = pa.Table.from_batches(
            [*(pending.to_batches() if pending else ()), batch]
        )
        while pending.num_rows >= size:
            yield _flatten_edges(pending[:size])
            pending = pending[size:]
    if pending:
        yield _flatten_edges(pending)


def _flatten_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["child"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = merge_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_child], nodes[roots[is_child]]], schema=edges.schema
    )
