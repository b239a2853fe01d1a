"""Recompression of word sequences (Jeż, "Recompression", 2016).

Each round replaces every run of identical symbols with a new symbol, then does the same for every
pair of a "left" and a "right" symbol. A new symbol's id (``name``) is a hash of its parts, and
determines its side. Ids are therefore consistent across tasks, with no dictionary to shuffle
between rounds.

Identical passages compress to identical symbols except near their boundaries. To bound that region,
each symbol tracks its *context*: the span of words it depends on. The same context always produces
the same symbol.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cloakroom.llm.arrays import hash_pairs, find_run_bounds, mark_run_starts


class Symbols(NamedTuple):
    """A sequence of symbols, each with its context as the word range ``[start, stop)``."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def select(self, selector: np.ndarray) -> "Symbols":
        return Symbols(*(field[selector] for field in self))


def levels(words: np.ndarray, context_words: int) -> Iterator[Symbols]:
    """Yield the symbols after each step, until all contexts span at least ``context_words`` words.

    A symbol that would depend on words outside the input has an out-of-bounds context on that side.
    """
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1)
    while (
        len(symbols.name) > 2
        and (symbols.stop - symbols.start)[1:-1].min() < context_words
    ):
        yield (symbols := _compress_runs(symbols, len(words)))
        yield (symbols := _compress_pairs(symbols, len(words)))
        symbols = symbols.select((symbols.start >= 0) & (symbols.stop <= len(words)))


def _compress_runs(symbols: Symbols, num_words: int) -> Symbols:
    """Compress maximal runs. The context includes both neighbours, since they delimit the run."""
    first, last = find_run_bounds(mark_run_starts(symbols.name))
    symbol_ids = hash_pairs(symbols.name[first], last - first + 1)
    return _build_parent_symbols(symbols, symbol_ids, first - 1, last + 1, num_words)


def _compress_pairs(symbols: Symbols, num_words: int) -> Symbols:
    """Compress left-right pairs. An unpaired symbol depends on the neighbour it failed to join."""
    is_left = symbols.name >> 63 == 0
    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
    first, last = find_run_bounds(~is_pair_end)
    pair_hashes = hash_pairs(symbols.name[first], symbols.name[last])
    symbol_ids = np.where(last > first, pair_hashes, symbols.name[first])
    return _build_parent_symbols(
        symbols, symbol_ids, first - ~is_left[first], last + is_left[last], num_words
    )


def _build_parent_symbols(
    children: Symbols,
    symbol_ids: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    num_words: int,
) -> Symbols:
    """Return parent symbols whose contexts span those of children ``first`` through ``last``."""
    starts = np.append(children.start, np.int32(-1))
    stops = np.append(children.stop, np.int32(num_words + 1))
    return Symbols(symbol_ids, starts[first], stops[last])
