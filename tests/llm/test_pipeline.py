from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from cloakroom.staging import stage
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, create_documents_df, load_docs
from tests.support import get_staging_dirs


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    stored_docs = [
        doc._replace(doc_id=1000 + doc.doc_id) for doc in load_docs(data_dir)
    ]
    docs_df = create_documents_df(spark, EDGE_CASE_DOCS + stored_docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    results = [docs_df]
    for _, apply_stage in corpus_pipeline.STAGES:
        results.append(stage(apply_stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    raw, filtered, deduped, cleaned, mixed = (
        [Doc(*row) for row in result.select(*Doc._fields).collect()]
        for result in results[:-1]
    )

    assert Counter(filtered) < Counter(raw) and len(filtered) > 0.75 * len(raw)
    assert Counter(deduped) < Counter(filtered)
    assert len({brute_force.simhash(doc.text) for doc in deduped}) == len(deduped)

    masks = brute_force.mark_duplicate_words(deduped, 20)
    remaining_words = [
        brute_force.drop_marked(brute_force.split_words(d.text), masks[d[:2]])
        for d in deduped
    ]
    assert sorted(brute_force.split_words(doc.text) for doc in cleaned) == sorted(
        filter(None, remaining_words)
    )
    assert results[3].filter("n_chars != length(text)").isEmpty()

    assert set(mixed) <= set(cleaned) and max(Counter(mixed).values()) == 2
    packed_doc_ids = [row.doc_id for row in results[-1].filter("start = 0").collect()]
    assert Counter(packed_doc_ids) == Counter(doc.doc_id for doc in mixed)


def test_empty_corpus_returns_no_chunks_and_cleans_up_intermediate_staging(
    spark, no_docs, tmp_path
):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    dirs_before = get_staging_dirs(spark)
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in chunks_df.columns and chunks_df.isEmpty()
    assert len(get_staging_dirs(spark) - dirs_before) == 1
