from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cloakroom.llm import queries
from cloakroom.llm.embedding_dedup import group_near_vectors
from cloakroom.llm.projection_forest import ForestShape, assign_leaves
from tests.llm import brute_force
from tests.support import INF, NAN, collect_rows, table

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_similar_vectors(rng, vectors, cosine):
    """For each unit vector, generate another with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def expected_groups(vectors):
    is_near = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    components = brute_force.find_connected_components(
        len(vectors), lambda a, b: is_near[a, b]
    )
    return [
        (n, is_near[n].sum() - 1, min(members), n == min(members))
        for n, members in enumerate(components)
    ]


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    near = normalize_vectors(rng.standard_normal((600, 48)))
    far = normalize_vectors(rng.standard_normal((300, 48)))
    vectors = np.vstack(
        [
            near,
            generate_similar_vectors(rng, near, 0.9001),
            far,
            generate_similar_vectors(rng, far, 0.8999),
        ]
    )
    vectors_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    actual = sorted(
        collect_rows(group_near_vectors(vectors_df, leaf_size=32, task_rows=700))
    )
    link_counts = np.array([n_links for _, n_links, _, _ in actual])
    assert (
        link_counts.max() == 1
        and link_counts[:1200].mean() >= 0.99
        and not link_counts[1200:].any()
    )


@pytest.mark.parametrize("pass_rows", [1200, 100_000])
def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, pass_rows):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(32) + 0.03 * rng.standard_normal((150, 32))
    chain = [normalize_vectors(rng.standard_normal((1, 32)))]
    for _ in range(20):
        chain.append(generate_similar_vectors(rng, chain[-1], 0.93))
    vectors = np.vstack(
        [rng.standard_normal((200, 32)), cluster, cluster[[0] * 40], *chain]
    )
    vectors_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    groups_df = group_near_vectors(
        vectors_df, recall=0.99999, leaf_size=24, pass_rows=pass_rows
    )
    assert sorted(collect_rows(groups_df)) == expected_groups(vectors)


def test_cluster_exceeding_task_rows_stays_in_one_leaf(spark):
    vectors = 1 + 0.001 * np.random.default_rng(3).standard_normal((60, 8))
    vectors_df = table(
        spark, "node long, vector array<double>", enumerate(vectors.tolist())
    )
    shape = ForestShape(
        trees=2, levels=2, margin=0.1, leaf_size=5, task_rows=20, seed=0
    )
    leaf_sizes = Counter(
        leaf for _, leaf, _ in collect_rows(assign_leaves(vectors_df, shape, [0, 1]))
    )
    assert list(leaf_sizes.values()) == [60, 60]


def test_edge_case_rows(spark, small_limits):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INF],
        [1.0, INF],
    ]
    cases = [
        *[((n, vector), (n, 0, n, True)) for n, vector in enumerate(invalid_vectors)],
        ((10, [1.0, 0.0]), (10, 4, 10, True)),
        ((10, [1.0, 0.0]), (10, 4, 10, True)),
        ((11, [1e300, -0.0]), (11, 4, 10, False)),
        ((12, [1e-300, 1e-301]), (12, 4, 10, False)),
        ((None, [1.0, -0.0]), (None, 4, 10, False)),
        ((None, [-1.0, 0.0]), (None, 0, None, True)),
        ((13, [1.0, 0.0, 0.0]), (13, 0, 13, True)),
    ]
    vectors_df = table(
        spark, f"{SCHEMA}, vector int, kept int", [(*row, 0, 0) for row, _ in cases]
    )
    assert Counter(collect_rows(group_near_vectors(vectors_df))) == Counter(
        expected for _, expected in cases
    )


def test_empty_table(spark):
    assert group_near_vectors(table(spark, SCHEMA, [])).collect() == []


def test_query(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    expected = expected_groups(np.array(embeddings["embedding"].to_pylist()))
    assert sorted(collect_rows(queries.embedding_groups(spark, data_dir))) == expected
