import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from cloakroom.llm.order_minhash import (
    signature_to_hex,
    signature_similarity,
    order_minhash,
)
from cloakroom.staging import stage
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, create_documents_df, generate_text
from tests.support import get_executed_plan, collect_rows


def spark_xxhash64(*values):
    """Hash byte strings like Spark's xxhash64, using each hash as the seed for the next."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def expected_signature(text, num_slots):
    pack_long = struct.Struct("<q").pack
    pack_int = struct.Struct("<i").pack
    words = brute_force.split_words(text)
    kmer_counts = Counter()
    occurrence_hashes = []
    for start in range(max(len(words) - 1, 1)):
        kmer = spark_xxhash64(*map(str.encode, words[start : start + 2])) >> 31
        kmer_counts[kmer] += 1
        occurrence_hashes.append(
            pack_long(spark_xxhash64(pack_long(kmer), pack_int(kmer_counts[kmer])))
        )
    minima = [
        min(
            (spark_xxhash64(pack_int(hash_index), kmer) >> 31, pos)
            for pos, kmer in enumerate(occurrence_hashes)
        )
        for hash_index in range(2 * num_slots)
    ]
    ordered_pairs = [
        sorted(minima[2 * slot :][:2], key=lambda m: m[::-1])
        for slot in range(num_slots)
    ]
    return tuple(
        spark_xxhash64(*[pack_long(value) for value, _ in pair])
        for pair in ordered_pairs
    )


def compute_similarity_to_first(spark, texts, **options):
    docs_df = create_documents_df(spark, [Doc(*row) for row in enumerate(texts)])
    signatures_df = stage(order_minhash(docs_df, **options))
    first_signature = F.lit(signatures_df.where("doc_id = 0").first().signature)
    similarity_df = signatures_df.orderBy("doc_id").select(
        signature_similarity("signature", first_signature)
    )
    return [similarity for (similarity,) in similarity_df.collect()]


def test_edge_case_rows(odd_docs):
    actual = [
        (doc_id, tuple(slots))
        for doc_id, slots in collect_rows(order_minhash(odd_docs, slots=3))
    ]
    expected = [
        (doc.doc_id, expected_signature(doc.text, 3)) for doc in set(EDGE_CASE_DOCS)
    ]
    assert Counter(actual) == Counter(expected)


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = generate_text(0, 600).split()
    edited = [
        words[:prefix_len] + generate_text(1, 600).split()[prefix_len:]
        for prefix_len in (600, 570, 400, 0)
    ]
    blocks_reversed = [
        word for start in range(550, -1, -50) for word in words[start : start + 50]
    ]
    texts = map(" ".join, [*edited, blocks_reversed, words * 4])
    same, close, far, unrelated, reordered, repeated = compute_similarity_to_first(
        spark, texts
    )
    assert 1 == same > close > far > unrelated == 0
    assert reordered < 0.3 and repeated < 0.3


def test_supports_character_kmers(spark):
    text = generate_text(0, 200).replace(" ", "")
    texts = [text, text[:-20], generate_text(1, 200).replace(" ", "")]
    _, close, unrelated = compute_similarity_to_first(
        spark, texts, kmer_units=8, slots=8, unit="(?s)."
    )
    assert close > 0.6 > 0.2 > unrelated


def test_hex_has_sixteen_digits_per_slot(spark):
    hex_signature = (
        spark.range(1).select(signature_to_hex(F.expr("array(10L, -1L)"))).first()[0]
    )
    assert hex_signature == "0" * 15 + "a" + "f" * 16


def test_texts_are_split_once_and_only_minima_are_shuffled(odd_docs):
    plan = get_executed_plan(order_minhash(stage(odd_docs)))
    assert (plan.count("regexp_extract_all"), plan.count("Exchange")) == (1, 1)
    assert "partial_min" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_empty_table_and_invalid_slot_count(no_docs):
    assert order_minhash(no_docs).collect() == []
    with pytest.raises(ValueError):
        order_minhash(no_docs, slots=0)
