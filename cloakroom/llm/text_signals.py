"""Heuristic labelling functions and hashed text features for the quality classifier."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cloakroom.llm.arrays import (
    Words,
    hash_pairs,
    hash_strings,
    find_run_bounds,
    mark_run_starts,
)

# Substitutions that map a word to its shape: "Word," -> "Aa,", "NO!!" -> "AA!!", "2024" -> "0".
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]", "A"),
    (r"AAA+", "AA"),
    (r"\p{N}+", "0"),
)


class TextSignals:
    """Language-independent word, word shape and repetition signals for a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        self.sizes = np.diff(words.offsets)
        self._rows = words.rows()
        self._codes = words.codes
        self._hashes = words.hashes()
        shapes = words.vocabulary
        self._shape_codes = np.arange(len(words.vocabulary))
        for pattern, replacement in _SHAPE_RULES:
            encoded = pc.replace_substring_regex(
                shapes, pattern, replacement
            ).dictionary_encode()
            shapes = encoded.dictionary
            self._shape_codes = encoded.indices.to_numpy()[self._shape_codes]
        self._shapes, self._shape_codes = shapes, self._shape_codes[words.codes]

        # `stutters` flags words equal to the previous word; `echoes`, words ending a repeated trigram.
        self.stutters = ~mark_run_starts(self._rows, words.codes)
        bigrams = hash_pairs(self._before(self._hashes), self._hashes)
        trigrams = hash_pairs(self._before(bigrams), self._hashes) + self._rows.astype(
            np.uint64
        )
        self.echoes = np.ones(len(trigrams), bool)
        self.echoes[np.unique(trigrams, return_index=True)[1]] = False

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by ``mask``."""
        counts = np.bincount(self._rows[mask], minlength=len(self.sizes))
        return counts / np.maximum(self.sizes, 1)

    def shaped(self, pattern: str) -> np.ndarray:
        """Return the fraction of each text's words whose shape contains a match for ``pattern``."""
        matches = [
            bool(re.search(pattern, shape)) for shape in self._shapes.to_pylist()
        ]
        return self.share(np.array(matches, bool)[self._shape_codes])

    def commonest_word(self) -> np.ndarray:
        """Return the count of the most frequent word in each text."""
        row_word_keys = np.sort(self._rows << 32 | self._codes)
        first, last = find_run_bounds(mark_run_starts(row_word_keys))
        counts = np.zeros(len(self.sizes), np.int64)
        np.maximum.at(counts, row_word_keys[first] >> 32, last - first + 1)
        return counts

    def features(self, num_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as text indices, feature indices and values to sum per feature.

        Each word contributes the word itself, its shape, and the shape bigram with the previous
        word. Shapes include the word's repetition flags. Words and shapes are hashed into separate
        halves of the feature space so that the many words do not collide with the few shapes.
        """
        repeat_flags = self.stutters + 2 * self.echoes
        shapes = hash_pairs(hash_strings(self._shapes)[self._shape_codes], repeat_flags)
        half = num_features // 2
        feature_indices = [
            shapes % half,
            hash_pairs(self._before(shapes), shapes) % half,
        ]
        feature_indices.append(half + self._hashes % half)
        rows = np.tile(self._rows, len(feature_indices))
        return (
            rows,
            np.concatenate(feature_indices).astype(np.int64),
            1 / self.sizes[rows],
        )

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, filling with 0 at the start of each text."""
        return np.where(mark_run_starts(self._rows), 0, np.roll(values, 1))


class Labeller(NamedTuple):
    """A labelling function that votes good or junk when its rule fires, and otherwise abstains."""

    name: str
    votes_good: bool
    fires: Callable[[TextSignals], np.ndarray]


# The labellers overlap intentionally, because their accuracies are estimated from their agreement.
DEFAULT_LABELLERS = (
    Labeller(
        "plain_words",
        True,
        lambda signals: signals.shaped(r"^(A|A?a|0)([-']A?a)*\W?$") >= 0.8,
    ),
    Labeller(
        "sentences", True, lambda signals: signals.shaped(r"[Aa0][.?!。]$") >= 0.015
    ),
    Labeller(
        "symbols", False, lambda signals: signals.shaped(r"[#$%&*|<>=^~{}\\]") > 0.25
    ),
    Labeller(
        "piled_punctuation",
        False,
        lambda signals: signals.shaped(r"([^\w.])\1$") > 0.25,
    ),
    Labeller("shouting", False, lambda signals: signals.shaped(r"^\W*AA\W*$") > 0.5),
    Labeller("few_letters", False, lambda signals: signals.shaped(r"^[^Aa]*$") > 0.35),
    Labeller("stutter", False, lambda signals: signals.share(signals.stutters) > 0.35),
    Labeller(
        "repeated_phrases", False, lambda signals: signals.share(signals.echoes) > 0.4
    ),
    Labeller(
        "one_word_dominates",
        False,
        lambda signals: signals.commonest_word() > 3 + signals.sizes / 5,
    ),
)
