import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from cloakroom.llm import queries
from cloakroom.llm.mixing import MixConfig, count_copies, mix_sources, plan_mix
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS, assert_extra_columns_preserved, load_docs
from tests.support import get_executed_plan, collect_rows, table


def create_weights_df(spark, weights):
    return table(spark, "source string, weight double", weights.items())


def assert_production_mix(rows, docs):
    sizes = defaultdict(Counter)
    for doc in docs:
        sizes[doc.source][doc] += len(brute_force.split_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    totals = {source: sizes[source].total() for source in sizes}
    targets = brute_force.allocate_budget(
        totals, dict(zip(sorted_sources, cycle([5, 2, 1]))), 1.5, 2
    )
    expected = [
        (d.doc_id, len(brute_force.split_words(d.text)), totals[d.source]) for d in docs
    ]
    assert Counter((row.doc_id, row.size, row.source_size) for row in rows) == Counter(
        expected
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.copies - target // totals[source] for row in source_rows} <= {0, 1}
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(sizes[source].values()) / 2


@pytest.mark.parametrize("budget", [0.0, 1.9, 5.0])
def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark, budget):
    sizes = {"a": 10, "b": 260, "c": 1000, None: 300, "unweighted": 50, "empty": 0}
    weights = {"a": 5.0, "b": 2.0, "c": 3.0, None: 0.5, "empty": 4.0, "absent": 9.0}
    docs_df = table(
        spark,
        "doc_id long, source string, n long",
        [(0, *row) for row in sizes.items()],
    )
    plan_df = plan_mix(
        docs_df,
        MixConfig(create_weights_df(spark, weights), budget, 3, F.col("n"), F.lit(1)),
    )
    expected = brute_force.allocate_budget(sizes, weights, budget, 3)
    assert dict(collect_rows(plan_df.select("source", "target"))) == pytest.approx(
        expected
    )


def test_sampling_is_quality_weighted_and_deterministic(spark):
    quality = F.expr("array(1d, 4d, NULL, double('NaN'))[CAST(doc_id % 4 AS INT)]")
    config = MixConfig(
        create_weights_df(spark, {"web": 1.0}), 1.1, 2, F.lit(1), quality
    )
    docs_df = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.lit("web").alias("source")
    )
    first, second = (
        Counter(collect_rows(mix_sources(docs_df.repartition(n), config)))
        for n in (2, 7)
    )
    assert first == second and len(first) == 12_000 and first.total() == 13_200
    sampled_counts = Counter(
        doc_id % 4 for (doc_id, _), copies in first.items() if copies == 2
    )
    assert set(sampled_counts) == {0, 1}
    # With exponential sampling keys, P(not sampled | weight 4) = P(not sampled | weight 1) ** 4.
    assert 1 - sampled_counts[1] / 3000 == pytest.approx(
        (1 - sampled_counts[0] / 3000) ** 4, abs=0.05
    )


def test_edge_case_rows(odd_docs, small_limits):
    counts_df = count_copies(odd_docs, queries.build_production_recipe(odd_docs))
    assert_production_mix(counts_df.collect(), EDGE_CASE_DOCS)
    assert_extra_columns_preserved(counts_df, replaced=["size"])


def test_empty_table(no_docs):
    assert (
        count_copies(no_docs, queries.build_production_recipe(no_docs)).collect() == []
    )


def test_query(spark, data_dir):
    mix_df = queries.source_mix(spark, data_dir)
    rows = mix_df.collect()
    assert_production_mix(rows, load_docs(data_dir))
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in rows)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mix_df))
