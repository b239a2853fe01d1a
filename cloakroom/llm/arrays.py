"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time, which bounds its memory usage.
CHUNK_BYTES = 1 << 20

# The multipliers of the SplitMix64 finalizer.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column_name: str = "text",
    size: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes of a column, exceeded by at most one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column_name]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            mark_run_starts(lengths_to_offsets(lengths)[:-1] // size)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch[start:stop]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def find_run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run, given a mask from ``mark_run_starts``."""
    boundaries = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    return boundaries[:-1], boundaries[1:] - 1


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into their elements, returning each element's range index and value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(counts)[:-1])[range_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MULTIPLIERS[1])
    return values ^ (values >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit integers."""
    return mix64(
        left.astype(np.uint64) * np.uint64(_MULTIPLIERS[0]) + right.astype(np.uint64)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts, split on ASCII whitespace only."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = codes != encoded.dictionary.index("").as_py()
        token_offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[token_offsets],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
