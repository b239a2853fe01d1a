from functools import partial
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cloakroom.llm.token_counts import (
    EDITS_SCHEMA,
    SegmentTree,
    apply_edits,
    count_tokens,
    edit_text,
    measure_segments,
)
from cloakroom.llm.vocabularies import load_ranks, get_vocabulary_path
from cloakroom.staging import stage
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCS, assert_extra_columns_preserved
from tests.support import get_executed_plan, table

TEXT_FRAGMENTS = [
    "the",
    "é",
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "s",
    "'ll",
    "1",
    "!",
    "\x1c",
    " ",
    "中",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return get_vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding(ranks):
    return load_ranks(Path(ranks).read_bytes())


@pytest.fixture(scope="module")
def recount():
    """Return a reference full-text token counter using the same vocabulary in ``tokenizers``."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    TEXTS,
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 12), TEXTS), max_size=6),
)
def test_segment_tree_totals_match_recount_after_edits(encoding, recount, text, edits):
    measure = partial(measure_segments, encoding, 3)
    tree = SegmentTree.over(measure(text))
    for start, length, replacement in edits:
        expected = text[:start] + replacement + text[start + length :]
        edit = {"start": start, "length": length, "replacement": replacement}
        text, _ = edit_text(text, tree, edit, measure)
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(text),
            recount(text),
        )


def test_counts_tokens_in_edge_case_rows_without_shuffle(
    spark, odd_docs, ranks, recount
):
    counts_df = count_tokens(stage(odd_docs), ranks)
    rows = counts_df.select("text", "n_tokens").collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    assert all(row.n_tokens == recount(row.text) for row in rows)
    assert "Exchange" not in get_executed_plan(counts_df)
    assert_extra_columns_preserved(counts_df, replaced=["n_tokens"])


def test_updates_stored_trees_by_reencoding_only_edited_segments(spark, ranks, recount):
    cases = [
        (
            LONG_TEXT,
            [(9000, 4, " new words ")],
            f"{LONG_TEXT[:9000]} new words {LONG_TEXT[9004:]}",
        ),
        ("a b c", [(-2, 3, "x"), (99, 99, " end"), (2, -5, "-")], "x -b c end"),
        ("a b c", [None, (None, 1, "x"), (0, None, "y"), (1, 2, None)], "yb c"),
        ("a b c", [(0, 5, ""), (0, 0, "anew")], "anew"),
        ("a b c", None, "a b c"),
        (None, [], None),
        (None, [(0, 0, "from nothing")], "from nothing"),
    ]
    docs_df = table(spark, f"text string, edits {EDITS_SCHEMA}, expected string", cases)
    for row in apply_edits(
        stage(count_tokens(docs_df, ranks)), F.col("edits"), ranks
    ).collect():
        assert (row.text, row.n_tokens) == (row.expected, recount(row.expected))
        assert row.chars_encoded < 600


def test_rebuilds_stale_segment_tree(spark, ranks, recount):
    stale_df = count_tokens(table(spark, "text string", [("old",)]), ranks)
    row = apply_edits(
        stale_df.withColumn("text", F.lit("a new text")), F.lit(None), ranks
    ).first()
    assert (row.n_tokens, row.chars_encoded) == (recount("a new text"), 10)


def test_empty_table(no_docs, ranks):
    assert apply_edits(count_tokens(no_docs, ranks), F.lit(None), ranks).collect() == []
