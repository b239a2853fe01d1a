"""Count tokens and incrementally maintain exact counts as texts are edited.

Each text is split into segments at pre-token boundaries, so its token count is the sum of the
segment counts. The segments are the leaves of a segment tree that stores character and token sums.
An edit locates the affected leaves by character offset, re-encodes only those leaves, and
propagates the new sums to the root.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.arrays import iter_chunks
from cloakroom.llm.corpus import expand_struct
from cloakroom.llm.steps import apply_arrow_udf
from cloakroom.llm.vocabularies import BroadcastVocabulary, load_ranks

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"

# Whitespace never follows non-whitespace within a pre-token, so this is a boundary in any context.
_SEGMENT_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")

_COUNT_SCHEMA = (
    "n_tokens long, token_tree struct<chars: array<int>, tokens: array<int>>"
)
_TREE_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)
_COUNT_FIELDS = [("n_tokens", pa.int64()), ("token_tree", _TREE_TYPE)]

# The (character count, token count) of each segment of a text.
Leaves = Sequence[tuple[int, int]]


def count_tokens(
    docs: DataFrame, ranks_file: str, segment_chars: int = 256
) -> DataFrame:
    """Add ``n_tokens`` to each row, along with the ``token_tree`` that ``apply_edits`` maintains.

    ``ranks_file`` is a byte-level vocabulary in tiktoken's format. The tree is a plain struct of
    two arrays, meant to be stored alongside the text. No shuffle is required.

    Null and empty texts have zero tokens, and long texts are not truncated. Rows are independent,
    so null ids and duplicate rows need no special handling. Empty input produces empty output.
    """
    vocabulary = BroadcastVocabulary(docs.sparkSession, ranks_file, load_ranks)
    text = F.col("text").cast("string")
    return expand_struct(
        docs,
        apply_arrow_udf(_count, _COUNT_SCHEMA, vocabulary, segment_chars, text=text),
    )


def apply_edits(
    counted_docs: DataFrame, edits: Column, ranks_file: str, segment_chars: int = 256
) -> DataFrame:
    """Apply edits to ``count_tokens`` output, updating ``text``, ``n_tokens`` and ``token_tree``.

    ``edits`` holds an array of edits per row, applied in order. Each replaces ``length`` code points
    at the zero-based offset ``start`` with ``replacement``. Offsets refer to the text after the
    preceding edits. ``chars_encoded`` reports how many characters were re-encoded. Use the same
    vocabulary that built the trees.

    Ranges are clamped to the text. A null array, edit or start is a no-op, and a null length or
    replacement is treated as empty. A null text stays null unless edited. A tree is rebuilt if it
    is null or does not match the length of the text.
    """
    edited = apply_arrow_udf(
        _edit,
        f"{_COUNT_SCHEMA}, text string, chars_encoded long",
        BroadcastVocabulary(counted_docs.sparkSession, ranks_file, load_ranks),
        segment_chars,
        text=F.col("text").cast("string"),
        tree=F.col("token_tree"),
        edits=edits.cast(EDITS_SCHEMA),
    )
    return expand_struct(counted_docs, edited)


class SegmentTree:
    """Character and token sums in heap order: the root is 1, and n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: Leaves) -> "SegmentTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * capacity + [*leaves] + [(0, 0)] * (capacity - len(leaves))
        tree = cls(*map(list, zip(*nodes, strict=True)))
        tree._sum_above(capacity, 2 * capacity - 1)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at ``position``, and that leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, first: int, last: int, leaves: Leaves) -> None:
        """Replace leaves ``first`` through ``last`` with ``leaves``, resizing the tree if needed."""
        free_slots = last + 1 - first - len(leaves)
        if free_slots < 0:
            old_nodes = list(zip(self.chars, self.tokens, strict=True))
            spliced = [
                *old_nodes[len(old_nodes) // 2 : first],
                *leaves,
                *old_nodes[last + 1 :],
            ]
            rebuilt = SegmentTree.over([leaf for leaf in spliced if leaf != (0, 0)])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, leaf in enumerate([*leaves, *[(0, 0)] * free_slots], first):
            self.chars[node], self.tokens[node] = leaf
        self._sum_above(first, last)

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.chars, self.tokens):
                for node in range(first, last + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


def measure_segments(
    encoding: tiktoken.Encoding, segment_chars: int, text: str
) -> Leaves:
    """Split at the first boundary after every ``segment_chars`` and return each segment's counts."""
    leaves, start = [], 0
    while start < len(text):
        boundary = _SEGMENT_BOUNDARY.search(text, start + max(segment_chars, 1))
        stop = boundary.start() if boundary else len(text)
        leaves.append((stop - start, len(encoding.encode_ordinary(text[start:stop]))))
        start = stop
    return leaves


def edit_text(
    text: str, tree: SegmentTree, edit: dict, measure_fn: Callable[[str], Leaves]
) -> tuple[str, int]:
    """Apply one edit to a text and its tree. Return the new text and re-encoded character count.

    The leaves containing the characters on either side of the edit are also re-encoded. The
    characters on both sides of each region boundary are then unchanged, so it remains valid.
    """
    start = min(max(edit["start"], 0), len(text))
    stop = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
    first_leaf, region_start = tree.locate(max(start - 1, 0))
    last_leaf, last_leaf_start = tree.locate(max(min(stop, len(text) - 1), 0))
    region_stop = last_leaf_start + tree.chars[last_leaf]
    region = (
        text[region_start:start] + (edit["replacement"] or "") + text[stop:region_stop]
    )
    tree.replace(first_leaf, last_leaf, measure_fn(region))
    return text[:region_start] + region + text[region_stop:], len(region)


def _count(
    vocabulary: BroadcastVocabulary, segment_chars: int, batch: pa.RecordBatch
) -> pa.Array:
    measure_fn = partial(measure_segments, vocabulary.loaded(), segment_chars)
    trees = (SegmentTree.over(measure_fn(text.as_py() or "")) for text in batch["text"])
    return pa.array(
        [(tree.tokens[1], vars(tree)) for tree in trees], pa.struct(_COUNT_FIELDS)
    )


def _edit(
    vocabulary: BroadcastVocabulary, segment_chars: int, batch: pa.RecordBatch
) -> pa.Array:
    measure_fn = partial(measure_segments, vocabulary.loaded(), segment_chars)
    result_type = pa.struct(
        [*_COUNT_FIELDS, ("text", pa.string()), ("chars_encoded", pa.int64())]
    )
    edited = (
        pa.array(
            [_edit_row(measure_fn, **row) for row in chunk.to_pylist()], result_type
        )
        for chunk in iter_chunks([batch])
    )
    return pa.concat_arrays([pa.array([], result_type), *edited])


def _edit_row(
    measure_fn: Callable[[str], Leaves],
    text: str | None,
    tree: dict | None,
    edits: list | None,
) -> tuple:
    text_length = len(text or "")
    if tree and tree["tokens"] and (tree["chars"] or [])[1:2] == [text_length]:
        segment_tree = SegmentTree(**tree)
        chars_encoded = 0
    else:
        segment_tree = SegmentTree.over(measure_fn(text or ""))
        chars_encoded = text_length
    for edit in edits or ():
        if edit and edit["start"] is not None:
            text, region_length = edit_text(text or "", segment_tree, edit, measure_fn)
            chars_encoded += region_length
    return segment_tree.tokens[1], vars(segment_tree), text, chars_encoded
