"""Remove every occurrence of long repeated byte strings, using suffix arrays.

The suffixes of a corpus do not fit in one array, so they are sorted one bucket at a time. A
suffix's bucket key is an anchor within its first ``min_bytes`` bytes, so suffixes that share that
prefix always share a bucket. Consecutive suffixes in a bucket are shuffled together as one
*fragment* of text, and buckets whose anchor occurs only once are skipped.

Each task concatenates whole buckets into a block of bounded size and sorts its suffixes with
difference-cover ranks. Hashes are only used for partitioning; matches are verified byte for byte.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import make_unique_name
from cloakroom.llm.anchors import (
    SPANS_SCHEMA,
    Stretches,
    collect_windows,
    merge_windows_into_spans,
    build_entry_batch,
    find_span_gaps,
    with_shared_segments,
)
from cloakroom.llm.arrays import (
    iter_chunks,
    expand_ranges,
    get_bytes_and_offsets,
    find_run_bounds,
    mark_run_starts,
    mix64,
)
from cloakroom.llm.corpus import (
    IDENTITY_SCHEMA,
    attach,
    expand_struct,
    select_keyed_texts,
    text_or_empty,
)
from cloakroom.llm.steps import apply_arrow_udf, durable
from cloakroom.llm.suffix_array import mark_repeated_starts
from cloakroom.operators.joins import balanced_join, union_all
from cloakroom.staging import stage
from cloakroom.tasks import make_task_function

# `first` and `windows` locate a fragment's suffixes in its document. `copied` flags a fragment with
# a known duplicate, and only one of the duplicates retains its `bytes`.
_FRAGMENT_SCHEMA = f"{IDENTITY_SCHEMA}, first int, windows int, bucket long, copied boolean, bytes binary"
_RUN_COLUMNS = ["doc_key", "text_hash", "first", "windows"]

# Periodic text has the same anchor throughout, so it is split into fragments of this many suffixes.
_FRAGMENT_SUFFIXES = 1024

# Each task caches up to this many duplicate fragments so their bytes are shuffled only once.
_MAX_CACHED_FRAGMENTS = 1 << 14

# Anchors are selected in slices of text small enough for their arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of ``min_bytes`` UTF-8 bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents. Returns ``docs`` with ``kept_bytes``, which is binary because a
    removal may split a character, and ``removed_spans``: the ``start`` and ``length``, in bytes, of
    each maximal removed span. Buckets with more than ``bucket_bytes`` of distinct fragments are
    split using longer anchors, which bounds task memory without changing the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are kept in full. Long
    texts are not truncated. Ids may be null or duplicated and do not affect the result: every row
    is a document, so duplicate rows match each other. Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError(f"a repeat has at least one byte, not {min_bytes}")
    runs_col = make_unique_name("runs", docs.columns)
    docs_with_runs = attach(
        docs,
        _repeated_suffixes(select_keyed_texts(docs), min_bytes, bucket_bytes),
        runs_col,
    )
    return_schema = f"kept_bytes binary, removed_spans {SPANS_SCHEMA}"
    data = text_or_empty().cast("binary")
    result = apply_arrow_udf(
        _cut_bytes, return_schema, min_bytes, data=data, runs=F.col(runs_col)
    )
    return expand_struct(docs_with_runs, result).drop(runs_col)


def bucket_suffixes(width: int, anchor_bytes: int, texts: pa.Array) -> Stretches:
    """Anchor each window at the substring of ``anchor_bytes`` bytes with the lowest prefix hash."""
    data, offsets = get_bytes_and_offsets(texts)
    positions = np.zeros(max(0, len(data) - width + 1), np.uint32)
    for start in range(0, len(positions), _SLICE_BYTES):
        data_slice = data[start : start + _SLICE_BYTES + width - 1]
        positions[start : start + _SLICE_BYTES] = start + _find_anchor_positions(
            data_slice, width, anchor_bytes
        )
    segments = Stretches.from_picks(positions, offsets, width)
    view = memoryview(data)
    hashes = [
        xxhash.xxh3_64_intdigest(view[pos : pos + anchor_bytes])
        for pos in segments.anchor.tolist()
    ]
    return segments._replace(anchor=np.array(hashes, np.uint64))


def _find_anchor_positions(
    data: np.ndarray, width: int, anchor_bytes: int
) -> np.ndarray:
    num_anchors = len(data) - anchor_bytes + 1
    anchors_per_window = width - anchor_bytes + 1
    padded = np.append(data, np.zeros(8, np.uint8))
    prefixes = np.ndarray(num_anchors, "<u8", padded, strides=(1,)) << 8 * max(
        0, 8 - anchor_bytes
    )
    min_keys = mix64(prefixes) << 32 | np.arange(num_anchors, dtype=np.uint64)
    covered = 1
    while step := min(covered, anchors_per_window - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return min_keys.astype(np.uint32)


@durable
def _repeated_suffixes(texts: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    slack = 2 * width // 3
    candidates = with_shared_segments(
        texts, partial(bucket_suffixes, width, width - slack)
    )
    fragments = stage(
        candidates.mapInArrow(make_task_function(_split_texts, width), _FRAGMENT_SCHEMA)
    )
    duplicate_dfs, bounded_dfs = [], []
    while True:
        duplicate_dfs.append(fragments.filter("bytes IS NULL").select(_RUN_COLUMNS))
        fragments = fragments.filter("bytes IS NOT NULL")
        # Once the anchor spans the whole window, a bucket contains only copies of one string.
        if (
            not slack
            or (
                oversized_buckets := _find_oversized_buckets(fragments, bucket_bytes)
            ).isEmpty()
        ):
            break
        slack //= 4
        bounded_dfs.append(
            balanced_join(fragments, oversized_buckets, ["bucket"], "left_anti")
        )
        fragments_to_split = balanced_join(
            fragments, oversized_buckets, ["bucket"], "left_semi"
        )
        split_fn = make_task_function(_split_fragments, width, width - slack)
        fragments = stage(fragments_to_split.mapInArrow(split_fn, _FRAGMENT_SCHEMA))

    buckets = union_all([*bounded_dfs, fragments]).repartition("bucket")
    repeats = buckets.sortWithinPartitions("bucket", *_RUN_COLUMNS).mapInArrow(
        make_task_function(_find_repeats_in_buckets, width), duplicate_dfs[0].schema
    )
    return collect_windows(union_all([repeats, *duplicate_dfs]))


def _find_oversized_buckets(fragments: DataFrame, limit: int) -> DataFrame:
    fragment_sizes = fragments.select(
        "bucket", F.xxhash64("bytes"), F.length("bytes").alias("size")
    )
    bucket_sizes = (
        fragment_sizes.distinct().groupBy("bucket").agg(F.sum("size").alias("size"))
    )
    return stage(bucket_sizes.filter(F.col("size") > limit).select("bucket"))


def _split_texts(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    emitted: set[bytes] = set()
    for chunk in iter_chunks(batches):
        starts = np.zeros(len(chunk), np.int32)
        is_duplicate = np.zeros(len(chunk), bool)
        rows = np.arange(len(chunk))
        sources = build_entry_batch(
            chunk, rows, first=starts, copied=is_duplicate, bytes=chunk["text"]
        )
        yield _deduplicate_across_chunks(
            _extract_fragments(
                sources, Stretches.from_lists(chunk["stretches"]), width
            ),
            emitted,
        )


def _split_fragments(
    width: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    emitted: set[bytes] = set()
    for chunk in iter_chunks(batches, "bytes"):
        segments, _ = bucket_suffixes(width, anchor_bytes, chunk["bytes"]).merged()
        yield _deduplicate_across_chunks(
            _extract_fragments(chunk, segments, width), emitted
        )


def _extract_fragments(
    sources: pa.RecordBatch, segments: Stretches, width: int
) -> pa.RecordBatch:
    """Extract the bytes of each segment from a full text or a longer fragment."""
    segment_idx, part_idx = expand_ranges(0, -(-segments.windows // _FRAGMENT_SUFFIXES))
    row = segments.row[segment_idx]
    first = segments.first[segment_idx] + part_idx * _FRAGMENT_SUFFIXES
    window_counts = np.minimum(
        segments.windows[segment_idx] - part_idx * _FRAGMENT_SUFFIXES,
        _FRAGMENT_SUFFIXES,
    )
    data, offsets = get_bytes_and_offsets(sources["bytes"])
    data, start = data.tobytes(), offsets[row] + first
    byte_slices = map(
        slice, start.tolist(), (start + window_counts + width - 1).tolist()
    )
    fragments = build_entry_batch(
        sources,
        row,
        first=(sources["first"].to_numpy()[row] + first).astype(np.int32),
        windows=window_counts.astype(np.int32),
        bucket=segments.anchor[segment_idx].astype(np.int64),
        copied=sources["copied"].take(row),
        bytes=pa.array([data[byte_slice] for byte_slice in byte_slices], pa.binary()),
    )
    return _deduplicate_fragments(fragments)


def _deduplicate_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Flag duplicate fragments as ``copied``, keeping the bytes of only the first occurrence."""
    codes = fragments["bytes"].dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    return _mark_duplicate_fragments(
        fragments, counts[codes] > 1, first_idx[codes] == np.arange(len(codes))
    )


def _deduplicate_across_chunks(
    fragments: pa.RecordBatch, emitted: set[bytes]
) -> pa.RecordBatch:
    """Deduplicate against the ``copied`` fragments already ``emitted``, and cache this chunk's."""
    is_emitted = np.array(
        [data in emitted for data in fragments["bytes"].to_pylist()], bool
    )
    deduplicated = _mark_duplicate_fragments(fragments, is_emitted, ~is_emitted)
    if len(emitted) > _MAX_CACHED_FRAGMENTS:
        emitted.clear()
    emitted.update(
        fragments["bytes"].filter(deduplicated["copied"]).drop_null().to_pylist()
    )
    return deduplicated


def _mark_duplicate_fragments(
    fragments: pa.RecordBatch, is_duplicate: np.ndarray, is_first: np.ndarray
) -> pa.RecordBatch:
    return (
        fragments.drop_columns(["copied", "bytes"])
        .append_column("copied", pc.or_(fragments["copied"], pa.array(is_duplicate)))
        .append_column(
            "bytes", pc.if_else(pa.array(is_first), fragments["bytes"], None)
        )
    )


def _find_repeats_in_buckets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated suffixes from fragments sorted by bucket."""
    pending = []
    for chunk in iter_chunks(batches, "bytes"):
        fragments = _deduplicate_fragments(pa.concat_batches([*pending, chunk]))
        yield fragments.filter(fragments["bytes"].is_null()).select(_RUN_COLUMNS)
        fragments = fragments.filter(fragments["bytes"].is_valid()).cast(chunk.schema)
        buckets = fragments["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _find_repeats_in_block(fragments[:last_bucket_start], width)
        pending = [fragments[last_bucket_start:]]
    for block in pending:
        yield _find_repeats_in_block(block, width)


def _find_repeats_in_block(block: pa.RecordBatch, width: int) -> pa.RecordBatch:
    text, offsets = get_bytes_and_offsets(block["bytes"])
    row, starts = expand_ranges(offsets[:-1], block["windows"].to_numpy())
    is_duplicate = block["copied"].to_numpy(zero_copy_only=False)
    is_repeated = mark_repeated_starts(text, starts, width) | is_duplicate[row]
    run_first, run_last = find_run_bounds(mark_run_starts(row, is_repeated))
    run_first, run_last = (
        run_first[is_repeated[run_first]],
        run_last[is_repeated[run_first]],
    )
    first = (
        block["first"].to_numpy()[row[run_first]]
        + starts[run_first]
        - offsets[row[run_first]]
    )
    window_counts = (run_last - run_first + 1).astype(np.int32)
    return build_entry_batch(
        block, row[run_first], first=first.astype(np.int32), windows=window_counts
    )


def _cut_bytes(width: int, batch: pa.RecordBatch) -> pa.StructArray:
    spans = merge_windows_into_spans(batch["runs"], width)
    kept_bytes = [
        b"".join(
            data[start:stop] for start, stop in find_span_gaps(removed_spans, len(data))
        )
        for data, removed_spans in zip(
            batch["data"].to_pylist(), spans.to_pylist(), strict=True
        )
    ]
    fields = [pa.array(kept_bytes, pa.binary()), spans]
    return pa.StructArray.from_arrays(fields, ["kept_bytes", "removed_spans"])
