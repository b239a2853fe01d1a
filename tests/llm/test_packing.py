import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cloakroom.llm import queries
from cloakroom.llm.packing import (
    assign_sequences,
    build_sequences,
    tokenize_and_split,
    plan_packing,
)
from cloakroom.llm.vocabularies import TextEncoder, get_vocabulary_path
from tests.llm.corpora import EDGE_CASE_DOCS, load_docs
from tests.support import collect_rows, table


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_vocabulary_path("word_bpe_49k.json")


def expected_chunks(docs, tokenizer_file, max_tokens):
    """Yield (doc_id, start, token ID bytes, document token count) for each chunk."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc in docs:
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), max_tokens):
            yield doc.doc_id, start, np.array(
                ids[start : start + max_tokens], "<u4"
            ).tobytes(), len(ids)


def validate_and_get_sequence_lengths(placements, max_tokens):
    """Check (sequence, offset, length) tuples for gaps and overlaps; return sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= max_tokens
    )
    return list(sequence_lengths.values())


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 60)))
def test_plan_assigns_each_rank_a_non_overlapping_position(histogram):
    lengths = sorted(Counter(histogram).elements(), reverse=True)
    placements = []
    for first_rank, count, first_sequence, num_sequences, first_offset in plan_packing(
        histogram, 32
    ):
        assert first_rank == len(placements)
        for index, length in enumerate(lengths[first_rank : first_rank + count]):
            layer, sequence = divmod(index, num_sequences)
            placements.append(
                (first_sequence + sequence, first_offset + layer * length, length)
            )
    assert sum(validate_and_get_sequence_lengths(placements, 32)) == sum(lengths)


def test_plan_prefers_sequence_with_most_free_space():
    *_, last = plan_packing({7: 1, 6: 1, 2: 1}, 10)
    assert (last.first_sequence, last.first_offset) == (1, 6)


def test_plan_is_compact_and_near_optimal_for_billions_of_equal_lengths():
    plan = plan_packing({128: 10**10 + 5, 1: 10**10}, 4096)
    num_sequences = max(
        placement.first_sequence + placement.sequences for placement in plan
    )
    assert len(plan) < 10 and num_sequences <= 129 * 10**10 / 4096 + 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    texts = [doc.text or "" for doc in EDGE_CASE_DOCS[:12]] + [
        "a ́b",
        "x 's",
        "ΟΔΟΣ ΟΔΟΣ",
    ]
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encoder = TextEncoder(Path(get_vocabulary_path(name)).read_bytes())
    for _ in ("new words", "known words"):
        ids, offsets = encoder.encode(pa.array(texts))
        for text, actual in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
            assert (
                actual.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
            )


def test_edge_case_rows_round_trip_through_packing(
    odd_docs, tokenizer_file, small_limits
):
    assigned_df = assign_sequences(
        tokenize_and_split(odd_docs, tokenizer_file, 2, 200), 200
    )
    recovered, placements = [], []
    for sequence in build_sequences(assigned_df, pad_id=7, max_tokens=200).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 200
        )
        assert (ids[sequence.n_tokens :] == 7).all()
        for offset, doc_id, start, length in sequence.pieces:
            recovered.append((doc_id, start, ids[offset : offset + length].tobytes()))
            placements.append((sequence.sequence_id, offset, length))
    validate_and_get_sequence_lengths(placements, 200)
    expected = [
        chunk[:3] for chunk in expected_chunks(EDGE_CASE_DOCS, tokenizer_file, 200)
    ]
    assert Counter(recovered) == Counter(expected)


def test_tie_breaking_is_independent_of_partitioning(spark):
    rows = [(n, 3 + n % 2, 0, 0) for n in range(60)]
    chunks_df = table(spark, "doc_id long, length long, offset int, row_id int", rows)
    first, second = (
        collect_rows(assign_sequences(chunks_df.repartition(n), 16)) for n in (1, 5)
    )
    assert sorted(first) == sorted(second)


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        assign_sequences(table(spark, "length long", [(17,), (None,), (3,)]), 16)


def test_empty_table(no_docs):
    assert queries.build_packing_layout(no_docs).collect() == []


def test_query(spark, data_dir, tokenizer_file):
    docs = load_docs(data_dir)
    rows = queries.packed_pieces(spark, data_dir).collect()
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), total)
        for doc_id, start, ids, total in expected_chunks(docs, tokenizer_file, 4096)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = validate_and_get_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2
