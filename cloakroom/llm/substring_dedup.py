"""Remove passages that occur earlier in the corpus, using recompression to find them.

1. Recompress all texts. For each window of words, select a high-level interior symbol (one whose
   context lies inside the window) as its anchor. Equal windows have the same interior symbols.
2. Shuffle the anchors once, about one per six words, to find those that are shared.
3. Verify the windows around shared anchors with a 96-bit hash of all their words, and remove all
   but the first occurrence of each.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.functions.names import make_unique_name
from cloakroom.llm.anchors import (
    SPANS_SCHEMA,
    RepeatedAnchorCache,
    Stretches,
    collect_windows,
    merge_windows_into_spans,
    build_entry_batch,
    find_span_gaps,
    generate_unique_keys,
    with_shared_segments,
)
from cloakroom.llm.arrays import (
    Words,
    iter_chunks,
    expand_ranges,
    hash_pairs,
    find_run_bounds,
    mark_run_starts,
)
from cloakroom.llm.corpus import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    WORD_PATTERN,
    attach,
    expand_struct,
    select_keyed_texts,
)
from cloakroom.llm.recompression import Symbols, levels
from cloakroom.llm.steps import apply_arrow_udf, durable
from cloakroom.tasks import make_task_function

# Preferred context length of an anchor, as a fraction of the window. Shorter contexts often match
# by chance, and longer ones fit in so few windows that many more anchors would be shuffled.
_CONTEXT_SHARE = 0.4

# A selection key packs a symbol's priority, part of its hash and its index, from high bits to low.
_MERIT_BITS, _PLACE_BITS = 12, 32
MAX_WINDOW = 2 ** (_MERIT_BITS - 1)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document, and the first is kept.
    Windows are matched against the original input, not the partly deduplicated text. Returns
    ``docs`` with the remaining ``text``, whitespace preserved, and ``removed_spans``: the
    ``start`` and ``length``, in words, of each maximal removed span.

    Null texts, empty texts and texts shorter than a window are unchanged. Long texts are not
    truncated. Null ids sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text are treated as one document and get the same result. Empty input
    produces empty output.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"a window has 1 to {MAX_WINDOW} words, not {window}")
    runs_col = make_unique_name("runs", docs.columns)
    docs_with_runs = attach(
        docs, _repeated_windows(select_keyed_texts(docs), window), runs_col
    )
    return_schema = f"text string, removed_spans {SPANS_SCHEMA}"
    text = F.col("text").cast("string")
    result = apply_arrow_udf(
        _cut_words, return_schema, window, text=text, runs=F.col(runs_col)
    )
    return expand_struct(docs_with_runs, result).drop(runs_col)


def interior_symbols(window: int, texts: pa.Array) -> Stretches:
    """Anchor each window at an interior symbol, hashed together with its context.

    A window inside a long run has no high-level symbol and falls back to one of its words.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    min_context = max(1, round(_CONTEXT_SHARE * window))
    positions = np.arange(len(hashes), dtype=np.int32)
    eligible = [Symbols(hashes, positions, positions + 1)]
    for level in levels(hashes, min_context):
        size = level.stop - level.start
        in_bounds = (level.start >= 0) & (level.stop <= len(hashes))
        eligible.append(
            level.select(in_bounds & (size >= min_context) & (size <= window))
        )
    symbols = Symbols(*map(np.concatenate, zip(*eligible, strict=True)))

    segments = Stretches.from_picks(
        _select_anchor_symbols(symbols, len(hashes), window), words.offsets, window
    )
    selected = symbols.select(segments.anchor)
    return segments._replace(
        anchor=_extend_hashes(selected.name, hashes, selected.start, selected.stop)
    )


def _select_anchor_symbols(symbols: Symbols, num_words: int, window: int) -> np.ndarray:
    """Return, for each window, the index of the highest-priority symbol whose context it contains."""
    size = (symbols.stop - symbols.start).astype(np.uint16)
    priority = np.where(size > 1, window + 1 - size, 0).astype(np.uint64)
    selection_keys = (
        priority << (64 - _MERIT_BITS)
        | symbols.name >> (_MERIT_BITS + _PLACE_BITS) << _PLACE_BITS
        | np.arange(len(size), dtype=np.uint64)
    )
    # After each iteration, max_keys[i] is the largest key within the `width` words starting at i.
    max_keys = np.zeros(num_words + 1, np.uint64)
    for width in range(1, window + 1):
        max_keys = np.maximum(max_keys[:-1], max_keys[1:])
        indices = np.flatnonzero(size == width)
        np.maximum.at(max_keys, symbols.start[indices], selection_keys[indices])
    return (max_keys & (2**_PLACE_BITS - 1)).astype(np.int64)


def _extend_hashes(
    hashes: np.ndarray, word_hashes: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Combine each of ``hashes`` with the word hashes in its ``[start, stop)`` range."""
    hashes, active, offset = hashes.copy(), np.arange(len(hashes)), 0
    while len(active := active[start[active] + offset < stop[active]]):
        hashes[active] = hash_pairs(hashes[active], word_hashes[start[active] + offset])
        offset += 1
    return hashes


@durable
def _repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    candidates = with_shared_segments(texts, partial(interior_symbols, window))
    schema = f"{IDENTITY_SCHEMA}, first int, settled int, name long, anchor int"
    hashed = candidates.mapInArrow(
        make_task_function(_hash_candidate_windows, window), schema
    )
    occurrence = F.rank().over(
        Window.partitionBy("name", "anchor").orderBy(*IDENTITY_COLUMNS, "first")
    )
    duplicate_count = F.greatest("settled", (occurrence > 1).cast("int"))
    return collect_windows(
        hashed.withColumn("windows", duplicate_count).filter("windows > 0")
    )


def _hash_candidate_windows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the candidate windows of documents, which must arrive in sorted order.

    A window this task has already seen is a duplicate regardless of other partitions. These windows
    are emitted as runs under unique keys, with the run length in ``settled``, so each task emits a
    hot key only once.
    """
    anchor_cache = RepeatedAnchorCache()
    for chunk in iter_chunks(_deduplicate_sorted_documents(batches)):
        words = Words.of(chunk["text"])
        segments = Stretches.from_lists(chunk["stretches"])
        segment_idx, first = expand_ranges(segments.first, segments.windows)
        row = segments.row[segment_idx]
        anchor = segments.anchor[segment_idx].astype(np.int32)
        start = words.offsets[row] + first
        hashes = _extend_hashes(
            np.zeros(len(start), np.uint64), words.hashes(), start, start + window
        )

        order = np.lexsort((anchor, hashes))
        is_first = mark_run_starts(hashes[order], anchor[order])
        run_first, run_last = find_run_bounds(is_first)
        is_first[run_first] = ~anchor_cache.meet(
            hashes[order[run_first]], run_last > run_first, anchor[order[run_first]]
        )
        earliest = order[is_first]
        duplicates = np.sort(order[~is_first])
        run_first, run_last = find_run_bounds(
            mark_run_starts(
                row[duplicates], first[duplicates] - np.arange(len(duplicates))
            )
        )
        hashes[duplicates[run_first]] = generate_unique_keys(
            chunk, row[duplicates[run_first]]
        )
        output_idx = np.concatenate([earliest, duplicates[run_first]])
        yield build_entry_batch(
            chunk,
            row[output_idx],
            first=first[output_idx].astype(np.int32),
            settled=np.concatenate(
                [np.zeros_like(earliest), run_last - run_first + 1]
            ).astype(np.int32),
            name=hashes[output_idx].astype(np.int64),
            anchor=anchor[output_idx],
        )


def _deduplicate_sorted_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop rows whose ``IDENTITY_COLUMNS`` match the previous row, even across batch boundaries."""
    previous_key = None
    for batch in filter(len, batches):
        keys = [batch[name].to_numpy() for name in IDENTITY_COLUMNS]
        is_new = mark_run_starts(*keys)
        is_new[0] = [key[0] for key in keys] != previous_key
        previous_key = [key[-1] for key in keys]
        yield batch.filter(is_new)


def _cut_words(window: int, batch: pa.RecordBatch) -> pa.StructArray:
    spans = merge_windows_into_spans(batch["runs"], window)
    texts = map(_remove_word_spans, batch["text"].to_pylist(), spans.to_pylist())
    fields = [pa.array(texts, pa.string()), spans]
    return pa.StructArray.from_arrays(fields, ["text", "removed_spans"])


def _remove_word_spans(text: str | None, spans: list[dict]) -> str | None:
    """Remove spans of words from a text, along with each span's trailing whitespace."""
    if not spans:
        return text
    boundaries = [
        0,
        *[word.start() for word in re.finditer(WORD_PATTERN, text)][1:],
        len(text),
    ]
    retained_ranges = find_span_gaps(spans, len(boundaries) - 1)
    return "".join(
        text[boundaries[start] : boundaries[stop]] for start, stop in retained_ranges
    )
