"""Prefilter candidates for duplicate fixed-width windows, with no false negatives.

Each window selects an *anchor* within it based only on its content, so identical windows have the
same anchor. Adjacent windows usually share an anchor and form a *segment* (see ``Stretches``), which
is shuffled as one row. A segment can contain a duplicate window only if its anchor occurs elsewhere.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.llm.arrays import (
    iter_chunks,
    hash_pairs,
    find_run_bounds,
    mark_run_starts,
)
from cloakroom.llm.corpus import IDENTITY_COLUMNS, IDENTITY_SCHEMA
from cloakroom.llm.steps import durable
from cloakroom.tasks import make_task_function

SPANS_SCHEMA = "array<struct<start: long, length: long>>"


class RepeatedAnchorCache:
    """Per-task cache of keys seen more than once in a chunk, used to avoid sending them again.

    Above ``limit`` keys, only those in the latest chunk are kept, which always includes hot keys.
    An eviction costs one extra shuffled row and never changes the result.
    """

    def __init__(self, limit: int = 1 << 18):
        self._limit = limit
        self._names = np.empty(0, np.uint64)
        self._tags = np.empty(0, np.int32)

    def meet(
        self, keys: np.ndarray, is_repeated: np.ndarray, tags: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the ``keys`` that were already cached, and cache the repeated ones.

        ``keys`` must be distinct and sorted ascending. ``tags`` extends each key by 32 bits.
        """
        tags = np.zeros(len(keys), np.int32) if tags is None else tags
        positions = np.searchsorted(self._names, keys)
        is_cached = positions < len(self._names)
        for cached, incoming in ((self._names, keys), (self._tags, tags)):
            is_cached[is_cached.copy()] = (
                cached[positions[is_cached]] == incoming[is_cached]
            )
        is_new = is_repeated & ~is_cached
        if len(self._names) + is_new.sum() > self._limit:
            self._names, self._tags = keys[is_new | is_cached], tags[is_new | is_cached]
        else:
            self._names = np.insert(self._names, positions[is_new], keys[is_new])
            self._tags = np.insert(self._tags, positions[is_new], tags[is_new])
        return is_cached


class Stretches(NamedTuple):
    """Segments as parallel arrays: text row, first window in that text, window count and anchor."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    @classmethod
    def from_picks(
        cls, anchors: np.ndarray, offsets: np.ndarray, width: int
    ) -> "Stretches":
        """Group consecutive windows of concatenated texts into segments by their selected anchor.

        Windows that cross a text boundary are excluded.
        """
        stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        boundaries = np.unique(
            np.concatenate([np.flatnonzero(mark_run_starts(anchors)), offsets, stops])
        )
        row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < stops[row_indices]
        row_indices = row_indices[in_bounds]
        starts = boundaries[:-1][in_bounds]
        return cls(
            row_indices,
            starts - offsets[row_indices],
            np.diff(boundaries)[in_bounds],
            anchors[starts],
        )

    @classmethod
    def from_lists(cls, segment_lists: pa.ListArray) -> "Stretches":
        """Build segments from the ``stretches`` column returned by ``with_shared_segments``."""
        fields = [
            segment_lists.flatten().field(name).to_numpy()
            for name in ("first", "windows", "anchor")
        ]
        return cls(pc.list_parent_indices(segment_lists).to_numpy(), *fields)

    def merged(self) -> tuple["Stretches", np.ndarray]:
        """Merge adjacent segments with the same anchor, as in periodic text, and flag those merged."""
        first, last = find_run_bounds(mark_run_starts(self.row, self.anchor))
        window_counts = self.first[last] + self.windows[last] - self.first[first]
        merged_segments = Stretches(
            self.row[first], self.first[first], window_counts, self.anchor[first]
        )
        return merged_segments, last > first


def with_shared_segments(
    texts: DataFrame, find: Callable[[pa.Array], Stretches]
) -> DataFrame:
    """Keep ``select_keyed_texts`` rows with a shared anchor, adding those segments as ``stretches``."""
    return sort_partitions(texts.join(_shared_stretches(texts, find), IDENTITY_COLUMNS))


def sort_partitions(texts: DataFrame) -> DataFrame:
    """Sort each partition, so that a retried task forms the same chunks and emits the same rows."""
    return texts.sortWithinPartitions(*IDENTITY_COLUMNS)


def collect_windows(runs: DataFrame) -> DataFrame:
    """Collect each document's distinct window runs (``first``, ``windows``) into a sorted array."""
    sorted_runs = F.sort_array(F.collect_set(F.struct("first", "windows")))
    return runs.groupBy(*IDENTITY_COLUMNS).agg(sorted_runs.alias("runs"))


def merge_windows_into_spans(runs: pa.ListArray, width: int) -> pa.ListArray:
    """Merge each sorted list of window runs into the maximal spans they cover."""
    row_indices = pc.list_parent_indices(runs).to_numpy()
    first_windows, window_counts = (
        field.to_numpy().astype(np.int64) for field in runs.flatten().flatten()
    )
    starts = row_indices << 32 | first_windows
    stops = np.maximum.accumulate(starts + window_counts + width - 1)
    first, last = find_run_bounds(starts > np.append(-1, stops)[:-1])
    spans = pa.StructArray.from_arrays(
        [first_windows[first], stops[last] - starts[first]], ["start", "length"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[first], np.arange(len(runs) + 1)), spans
    )


def find_span_gaps(spans: list[dict], size: int) -> list[tuple[int, int]]:
    """Return the (start, stop) intervals of ``range(size)`` that no span covers."""
    starts = [0, *(span["start"] + span["length"] for span in spans)]
    stops = [*(span["start"] for span in spans), size]
    return [
        (start, stop) for start, stop in zip(starts, stops, strict=True) if start < stop
    ]


def generate_unique_keys(chunk: pa.RecordBatch, row_indices: np.ndarray) -> np.ndarray:
    """Return a unique shuffle key per entry, for entries that do not need to be co-located."""
    doc_hashes = hash_pairs(chunk["doc_key"].to_numpy(), chunk["text_hash"].to_numpy())
    return hash_pairs(doc_hashes[row_indices], np.arange(len(row_indices)))


def build_entry_batch(
    chunk: pa.RecordBatch, row_indices: np.ndarray, **columns: object
) -> pa.RecordBatch:
    """Build a batch from the ``IDENTITY_COLUMNS`` of the given ``chunk`` rows, plus ``columns``."""
    return pa.record_batch(
        {name: chunk[name].take(row_indices) for name in IDENTITY_COLUMNS} | columns
    )


@durable
def _shared_stretches(
    texts: DataFrame, find: Callable[[pa.Array], Stretches]
) -> DataFrame:
    schema = f"{IDENTITY_SCHEMA}, first int, windows int, anchor long, salt int, shared boolean"
    segments = sort_partitions(texts).mapInArrow(
        make_task_function(_emit_segments, find), schema
    )
    occurrences = F.count("*").over(Window.partitionBy("anchor", "salt"))
    return (
        segments.withColumn("shared", F.col("shared") | (occurrences > 1))
        .filter("shared")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(F.struct("first", "windows", "anchor"))).alias(
                "stretches"
            )
        )
    )


def _emit_segments(
    find: Callable[[pa.Array], Stretches], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit all segments, marking those whose anchor repeats within a chunk as shared map-side.

    Only the first occurrence stays unsalted, to match rows from other tasks. The rest, including
    those in later chunks, are salted to avoid skew: a hot anchor sends one unsalted row per task.
    """
    cache = RepeatedAnchorCache()
    for chunk in iter_chunks(batches):
        segments, is_periodic = find(chunk["text"]).merged()
        anchors, first_indices, inverse, counts = np.unique(
            segments.anchor, return_index=True, return_inverse=True, return_counts=True
        )
        is_cached = cache.meet(anchors, counts > 1)
        salt = generate_unique_keys(chunk, segments.row).astype(np.int32)
        salt[first_indices[~is_cached]] = 0
        yield build_entry_batch(
            chunk,
            segments.row,
            first=segments.first.astype(np.int32),
            windows=segments.windows.astype(np.int32),
            anchor=segments.anchor.astype(np.int64),
            salt=salt,
            shared=is_periodic | (is_cached | (counts > 1))[inverse],
        )
