import random
from collections import defaultdict
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cloakroom.llm import anchors, queries, queries_sql, substring_dedup
from cloakroom.llm.arrays import mix64
from cloakroom.llm.recompression import levels
from cloakroom.llm.substring_dedup import interior_symbols, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    PASSAGE,
    Doc,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_table, settings, get_staging_dirs


def generate_overlapping_texts(seed, count):
    """Generate texts by concatenating shared segments of runs, periodic and random letters."""
    rng = random.Random(seed)
    periods = [rng.choices("abc"[: 1 + n % 3], k=rng.randint(1, 9)) for n in range(12)]
    parts = [period * (1 + n % 5) for n, period in enumerate(periods)]
    parts += [rng.choices("abcdefgh", k=30) for _ in range(4)]
    return [
        " ".join(sum(rng.choices(parts, k=rng.randint(0, 7)), [])) for _ in range(count)
    ]


def assert_dedup_matches_brute_force(cleaned_df, docs, window):
    masks = brute_force.mark_duplicate_words(docs, window)
    rows = cleaned_df.select("doc_id", "original", "text", "removed_spans").collect()
    assert len(rows) == len(docs)
    for doc_id, original, text, spans in rows:
        is_removed = masks[doc_id, original]
        assert spans == brute_force.get_marked_spans(is_removed)
        expected_words = brute_force.drop_marked(
            brute_force.split_words(original), is_removed
        )
        assert brute_force.split_words(text) == expected_words
        assert spans or text == original


def test_same_context_produces_same_symbols_at_any_offset():
    letters = " ".join(generate_overlapping_texts(0, 60)).split()
    text = "".join(letters)
    word_hashes = mix64(np.array(list(map(ord, letters)), np.uint64))
    sizes = []
    for level in levels(word_hashes, 12):
        symbols = {
            symbol
            for symbol in zip(*level, strict=True)
            if 150 < symbol[1] < len(text) - 400
        }
        for symbol_hash, start, stop in sorted(symbols)[::5]:
            next_start = text.find(text[start:stop], start + 1, len(text) - 400)
            assert (
                next_start < 0
                or (symbol_hash, next_start, next_start + stop - start) in symbols
            )
        sizes.append(len(level.name))
    assert len(sizes) >= 4 and sizes[-1] < len(word_hashes) / 2


@pytest.mark.parametrize("window", [1, 2, 5, 20, 50])
def test_each_window_has_one_anchor_shared_by_identical_windows(window):
    texts = generate_overlapping_texts(window, 150)
    anchors_by_window = defaultdict(set)
    for batch in (texts, *[[text] for text in texts]):
        covered_windows = 0
        segments = interior_symbols(window, pa.array(batch))
        for row, first, count, anchor in zip(*segments, strict=True):
            for start in range(first, first + count):
                anchors_by_window[
                    tuple(batch[row].split()[start : start + window])
                ].add(anchor)
            covered_windows += count
        assert covered_windows == sum(
            max(len(text.split()) - window + 1, 0) for text in batch
        )
    assert {len(window_anchors) for window_anchors in anchors_by_window.values()} == {1}


def test_shuffled_anchors_are_sparse_and_rarely_collide():
    segments = interior_symbols(20, pa.array([generate_text(0, 20_000)]))
    assert len(segments.anchor) < 20_000 / 5 and len(set(segments.anchor)) > 0.99 * len(
        segments.anchor
    )


@pytest.mark.parametrize("window", [3, 20])
def test_overlapping_repeats_across_partitions(spark, small_limits, window):
    rows = [Doc(*row) for row in enumerate(generate_overlapping_texts(7, 80))]
    docs_df = create_documents_df(spark, rows, partitions=5)
    cleaned_df = remove_repeated_passages(
        docs_df.withColumn("original", docs_df["text"]), window
    )
    assert_dedup_matches_brute_force(cleaned_df, rows, window)


def test_duplicate_texts_and_rows_across_arrow_batches(spark):
    texts = generate_overlapping_texts(9, 12)
    rows = [
        Doc(n, texts[n // 2 % 12] if n % 7 else generate_text(n, 30)) for n in range(90)
    ]
    rows += [Doc(-1, f"{PASSAGE} {PASSAGE}")] * 11
    docs_df = create_documents_df(spark, rows, partitions=2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        cleaned_df = remove_repeated_passages(
            docs_df.withColumn("original", docs_df["text"])
        )
        assert_dedup_matches_brute_force(cleaned_df, rows, 20)


def test_hot_passage_is_emitted_unsalted_once_per_task_across_batches():
    text = generate_text(0, 60)
    segments = interior_symbols(20, pa.array([text]))
    fields = [segments.first, segments.windows, segments.anchor.astype(np.int64)]
    segment_structs = pa.StructArray.from_arrays(
        fields, ["first", "windows", "anchor"]
    ).to_pylist()
    rows = [
        {"doc_key": n, "text_hash": 0, "text": text, "stretches": segment_structs}
        for n in range(30)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(3)

    emitted_segments = pa.Table.from_batches(
        anchors._emit_segments(partial(interior_symbols, 20), batches)
    )
    assert emitted_segments["salt"].to_pylist().count(0) == len(segment_structs)
    hashed_windows = pa.Table.from_batches(
        substring_dedup._hash_candidate_windows(20, batches)
    )
    assert hashed_windows["settled"].to_pylist().count(0) == segments.windows.sum()


def test_full_cache_retains_hot_key_and_distinguishes_tags():
    cache = anchors.RepeatedAnchorCache(limit=3)

    def check_and_add(*keys, tag=0):
        tags = np.full(len(keys), tag, np.int32)
        return cache.meet(
            np.array(keys, np.uint64), np.ones(len(keys), bool), tags
        ).tolist()

    assert check_and_add(1, 5, 9) == [False, False, False]
    assert check_and_add(2, 5) == [False, True]
    assert check_and_add(1, 2, 5) == [False, True, True]
    assert check_and_add(5, tag=1) == [False]


def test_edge_case_rows(spark, odd_docs):
    dirs_before = get_staging_dirs(spark)
    cleaned_df = remove_repeated_passages(
        odd_docs.withColumn("original", odd_docs["text"])
    )
    assert len(get_staging_dirs(spark) - dirs_before) == 1
    assert_dedup_matches_brute_force(cleaned_df, EDGE_CASE_DOCS, 20)
    assert_extra_columns_preserved(cleaned_df, replaced=["removed_spans"])


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_documents_df(
        spark, [Doc(1, PASSAGE), Doc(2, f" Title\n\n{PASSAGE}\nLast  line\n")]
    )
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.filter("doc_id = 2").first().text == " Title\n\nLast  line\n"


def test_empty_table(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []


def test_query_on_multi_chunk_table(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = pa.table(conn.sql(queries_sql.REPEATED_PASSAGES_SQL))
    assert_same_table(queries.repeated_passages(spark, data_dir), expected)
