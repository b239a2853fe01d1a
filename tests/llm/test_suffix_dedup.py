import hashlib
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from cloakroom.llm import queries, suffix_dedup
from cloakroom.llm.suffix_array import COVER, PERIOD, iter_sorted_suffixes
from cloakroom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    PASSAGE,
    Doc,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    load_docs,
)
from tests.support import collect_rows, settings

RANDOM_BYTES = bytes(random.Random(0).choices(b"\x00a\xff", k=400))


def assert_dedup_matches_brute_force(cleaned_df, docs, width):
    masks = brute_force.mark_duplicate_bytes(docs, width)
    rows = cleaned_df.select("text", "kept_bytes", "removed_spans").collect()
    assert len(rows) == len(docs)
    for text, kept_bytes, spans in rows:
        data = (text or "").encode()
        assert spans == brute_force.get_marked_spans(masks[data])
        assert kept_bytes == bytes(brute_force.drop_marked(data, masks[data]))


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"x",
        b"banana",
        b"\x00" * 500,
        b"ab" * 365,
        RANDOM_BYTES * 3,
        RANDOM_BYTES + b"b" + RANDOM_BYTES + b"\x00" * 90,
    ],
    ids=["one byte", "short", "zeros", "periodic", "long ties", "ties before zeros"],
)
@pytest.mark.parametrize("bucket_size", [16, 10_000])
def test_concatenated_buckets_equal_suffix_array(text, bucket_size):
    buckets = iter_sorted_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text)), bucket_size
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected


def test_edge_case_rows_and_repeats_at_min_length_boundary(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=1200))
    below_threshold = letters[:399]
    at_threshold = letters[400:800]
    split_across_docs = letters[800:]
    texts = [
        f"1{below_threshold}1",
        f"2{below_threshold}2",
        f"é{at_threshold}é",
        f"Ⱪ{at_threshold[:-1]}",
        f"4{at_threshold}4",
        split_across_docs,
    ]
    texts += [split_across_docs[:200], split_across_docs[200:]]
    rows = EDGE_CASE_DOCS + [Doc(100 + n, text) for n, text in enumerate(texts)]
    cleaned_df = remove_repeated_bytes(create_documents_df(spark, rows))
    assert_dedup_matches_brute_force(cleaned_df, rows, 400)
    assert_extra_columns_preserved(cleaned_df, replaced=["removed_spans"])


@pytest.mark.parametrize("width", [5, 400])
def test_splitting_oversized_buckets_preserves_result(spark, small_limits, width):
    rows = [
        Doc(
            n,
            f"{generate_text(n, 40)} {PASSAGE[n : 440 + n % 9]} {generate_text(-n, 9)}",
        )
        for n in range(60)
    ]
    with mock.patch.object(
        suffix_dedup, "balanced_join", wraps=suffix_dedup.balanced_join
    ) as join_spy:
        cleaned_df = remove_repeated_bytes(
            create_documents_df(spark, rows), width, bucket_bytes=1000
        )
    assert join_spy.called
    assert_dedup_matches_brute_force(cleaned_df, rows, width)


def test_duplicate_texts_across_arrow_batches(spark):
    rows = [Doc(n, generate_text(n // 3 % 4, 120)) for n in range(48)]
    rows += [
        Doc(100 + n, f"{generate_text(-1 - n, 30)} {generate_text(n, 120)[9:450]}")
        for n in range(6)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        cleaned_df = remove_repeated_bytes(
            create_documents_df(spark, rows, partitions=2)
        )
        assert_dedup_matches_brute_force(cleaned_df, rows, 400)


def test_hot_fragment_bytes_are_emitted_once_per_task():
    text = generate_text(0, 120)
    segments = [{"first": 0, "windows": 9, "anchor": 1}]
    rows = [
        {"doc_key": n, "text_hash": 0, "text": text, "stretches": segments}
        for n in range(31)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(3)
    fragments = pa.Table.from_batches(suffix_dedup._split_texts(400, batches))
    assert fragments["copied"].to_pylist() == [True] * 31
    assert fragments["bytes"].drop_null().to_pylist() == [text.encode()[:408]]


def test_empty_table(no_docs):
    assert remove_repeated_bytes(no_docs).collect() == []


def test_query_on_multi_chunk_table(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = load_docs(data_dir)
    masks = brute_force.mark_duplicate_bytes(docs, 400)
    expected = []
    for doc in docs:
        data = doc.text.encode()
        digest = hashlib.sha256(
            bytes(brute_force.drop_marked(data, masks[data]))
        ).hexdigest()
        num_spans = len(brute_force.get_marked_spans(masks[data]))
        expected.append((doc.doc_id, len(data), sum(masks[data]), num_spans, digest))
    assert sorted(collect_rows(queries.repeated_bytes(spark, data_dir))) == sorted(
        expected
    )
