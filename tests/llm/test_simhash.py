import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from cloakroom.llm import bk_tree, queries
from cloakroom.llm.bk_tree import Forest, hamming
from cloakroom.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    build_key_masks,
    link_fingerprints,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS, assert_extra_columns_preserved, load_docs
from tests.support import get_executed_plan, collect_rows, table


def generate_fingerprint_chains(count):
    """Generate distinct fingerprints by repeatedly flipping up to five bits of an earlier one."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return np.array(fingerprints, np.uint64).astype(np.int64)


def expected_groups(docs):
    fingerprints = [brute_force.simhash(doc.text) for doc in docs]
    ids = [doc.doc_id for doc in docs]
    components = brute_force.find_connected_components(
        len(ids), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() < 4
    )
    component_ids = [brute_force.smallest_id(ids, members) for members in components]
    return list(zip(ids, fingerprints, component_ids, strict=True))


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_search_returns_exactly_the_nodes_within_radius_in_same_tree(radius):
    fingerprints = generate_fingerprint_chains(700)
    keys = np.arange(len(fingerprints)) % 3
    hits = Forest.build(keys, fingerprints).search(keys, fingerprints, radius)
    actual = [
        pair
        for query_indices, nodes in hits
        for pair in zip(query_indices, nodes, strict=True)
    ]
    is_near = (hamming(fingerprints[:, None], fingerprints) <= radius) & (
        keys[:, None] == keys
    )
    assert sorted(actual) == [tuple(pair) for pair in np.argwhere(is_near)]


def test_search_prunes_most_nodes():
    fingerprints = np.random.default_rng(0).integers(2**63, size=4000)
    keys = np.zeros(4000, np.int64)
    forest = Forest.build(keys, fingerprints)
    with mock.patch.object(bk_tree, "hamming", wraps=hamming) as hamming_spy:
        list(forest.search(keys[:50], fingerprints[:50], 3))
    assert sum(len(call.args[0]) for call in hamming_spy.call_args_list) < 50 * 4000 / 4


@pytest.mark.parametrize("fingerprints, trees", [(1000, 4), (10**8, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_at_least_one_key_unchanged(fingerprints, trees):
    masks = build_key_masks(fingerprints, 3)
    assert len(masks) == trees
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize("shard_size", [6, 4096])
def test_linked_components_match_brute_force(spark, any_limits, shard_size):
    fingerprints = generate_fingerprint_chains(150)
    links_df = link_fingerprints(
        table(spark, "node long", fingerprints[:, None].tolist()), 3, shard_size
    )
    broadcast_enabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    assert ("BroadcastHashJoin" in get_executed_plan(links_df)) == broadcast_enabled
    pairs = set(map(frozenset, collect_rows(links_df)))
    is_near = hamming(fingerprints[:, None], fingerprints) <= 3
    actual = brute_force.find_connected_components(
        150, lambda a, b: frozenset(fingerprints[[a, b]]) in pairs
    )
    assert actual == brute_force.find_connected_components(
        150, lambda a, b: is_near[a, b]
    )


def test_edge_case_rows(odd_docs, small_limits):
    groups = collect_rows(group_near_duplicates(odd_docs))
    unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in groups
    ]
    assert Counter(unsigned) == Counter(expected_groups(EDGE_CASE_DOCS))


def test_keeps_exactly_one_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    groups = expected_groups(EDGE_CASE_DOCS)
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component in groups
        if doc_id == component
    }
    actual = [
        (row.doc_id, brute_force.simhash(row.text)) for row in deduped_df.collect()
    ]
    assert Counter(actual) == Counter(representatives)
    assert deduped_df.columns == odd_docs.columns
    assert_extra_columns_preserved(deduped_df)


def test_empty_table(no_docs):
    assert group_near_duplicates(no_docs).collect() == []


def test_query(spark, data_dir):
    expected = expected_groups(load_docs(data_dir))
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert sorted(collect_rows(queries.simhash_groups(spark, data_dir))) == sorted(
        expected_hex
    )
