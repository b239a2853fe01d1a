import numpy as np
import pytest
from pyspark.sql import functions as F

from cloakroom.llm import queries
from cloakroom.llm.label_model import LabelModel
from cloakroom.llm.quality import classify_quality, drop_low_quality, fit_quality_model
from cloakroom.llm.text_signals import DEFAULT_LABELLERS, Labeller
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
)


def compute_retention_rates(spark, scored_df, data_dir):
    """Return the retention rates of documents labelled high and low quality, in that order."""
    labelled_df = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    return rates[1], rates[0]


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    votes_good = np.array([True, True, False, False, False])
    is_good = rng.random(40_000) < 0.75
    rates = np.where(
        is_good[:, None], [0.9, 0.6, 0.02, 0.1, 0.3], [0.2, 0.3, 0.7, 0.8, 0.35]
    )
    fired = rng.random(rates.shape) < rates
    model = LabelModel.fit(votes_good, *np.unique(fired, axis=0, return_counts=True))
    accuracies = [
        (is_good[fired[:, n]] == vote).mean() for n, vote in enumerate(votes_good)
    ]
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)


def test_classifies_held_out_documents_despite_uninformative_labeller(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = queries.read_documents(spark, data_dir)
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    noise_labeller = Labeller("coin", False, lambda text: text.sizes % 4 == 0)
    model = fit_quality_model(
        docs_df.filter(~is_held_out),
        [*DEFAULT_LABELLERS, noise_labeller],
        sample_rows=400,
    )
    assert model.accuracies["coin"] < 0.3 < 0.9 < model.accuracies["symbols"]
    recall, false_positive_rate = compute_retention_rates(
        spark, classify_quality(docs_df.filter(is_held_out), model), data_dir
    )
    assert recall >= 0.99 and false_positive_rate <= 0.1


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = create_documents_df(
        spark, [Doc(n, generate_text(n, 1 + n % 90)) for n in range(400)]
    )
    assert drop_low_quality(docs_df, fit_quality_model(docs_df)).count() == 400


def test_edge_case_rows(odd_docs):
    scored_df = classify_quality(odd_docs, fit_quality_model(odd_docs))
    rows = scored_df.select("doc_id", "text", "quality_score", "kept").collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    assert len({(row.text, row.quality_score) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert {row.quality_score for row in rows if row.doc_id in (4, 5, 6)} == {0}
    assert {row.doc_id for row in rows if row.kept} & {1, 8, 10, 13, 14} == {
        1,
        8,
        13,
        14,
    }
    assert_extra_columns_preserved(scored_df, replaced=["kept"])


def test_model_fit_on_empty_table_keeps_all_documents_with_words(no_docs, odd_docs):
    model = fit_quality_model(no_docs)
    assert classify_quality(no_docs, model).collect() == []
    assert drop_low_quality(odd_docs, model).count() == len(EDGE_CASE_DOCS) - 4


def test_query(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    recall, false_positive_rate = compute_retention_rates(
        spark, queries.quality_scores(spark, data_dir), data_dir
    )
    assert recall >= 0.995 and false_positive_rate <= 0.04
