"""Word-level statistics for a batch of texts: ratios for heuristic labelers and hashed features for a scorer."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.llm.hashing import (
    hash_to_bucket,
    hash_strings,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    mix64,
    split_words,
)
from coppice.llm.linear import N_FEATURES, sqrt_frequencies

# Word shapes collapse runs of uppercase letters to A, other letters to a, and digits to 0: "Mr." becomes "Aa.".
SHAPE_REPLACEMENTS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}
ROW_BITS = 12


class WordProfiles:
    """Word statistics for a batch of fewer than ``2 ** ROW_BITS`` texts.

    Each share is a fraction of a text's word count, or 0 if the text has no words.
    """

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts)
        self._hashes = self._words.hashes()
        self.n_words = self._words.counts
        self._row = parent_indices(self.n_words)

    def share_shaped(self, pattern: str) -> np.ndarray:
        """Return the fraction of words whose shape contains a match for ``pattern``."""
        matches = pc.match_substring_regex(self._shapes.dictionary, pattern).to_numpy(
            zero_copy_only=False
        )
        rows, shapes, counts = self._shape_counts
        return self._share(rows, counts * matches[shapes])

    @cached_property
    def share_distinct(self) -> np.ndarray:
        """Ratio of distinct words to total words in each text."""
        return self._share(self._word_counts[0])

    @cached_property
    def share_echoed(self) -> np.ndarray:
        """Fraction of words that start a 4-gram seen earlier in the same text."""
        is_ngram_start = (
            concat_ranges(np.zeros_like(self.n_words), self.n_words) + 4
            <= self.n_words[self._row]
        )
        rows, _, counts = _count_per_row(
            self._row[is_ngram_start], rolling_hashes(self._hashes, 4)[is_ngram_start]
        )
        return self._share(rows, counts - 1)

    def features(self) -> np.ndarray:
        """Build hashed features from words, word shapes and each word's relative frequency in its text."""
        word_rows, words, word_counts = self._word_counts
        shape_rows, shapes, shape_counts = self._shape_counts
        rarity = np.where(
            word_counts > 2, 1 + np.log2(self.n_words[word_rows] / word_counts), 0
        ).astype(np.uint64)
        tokens = np.concatenate(
            [words, rarity, hash_strings(self._shapes.dictionary)[shapes]]
        )
        flat_indices = np.concatenate(
            [word_rows, word_rows, shape_rows]
        ) * N_FEATURES + hash_to_bucket(mix64(tokens), N_FEATURES)
        counts = np.concatenate([word_counts, word_counts, shape_counts])
        return sqrt_frequencies(
            np.bincount(flat_indices, counts, len(self.n_words) * N_FEATURES).reshape(
                -1, N_FEATURES
            )
        )

    @cached_property
    def _shapes(self) -> pa.DictionaryArray:
        shapes = self._words.distinct
        for pattern, replacement in SHAPE_REPLACEMENTS.items():
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        return shapes.dictionary_encode()

    @cached_property
    def _shape_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _count_per_row(
            self._row,
            self._shapes.indices.to_numpy().astype(np.uint64)[self._words.codes],
        )

    @cached_property
    def _word_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _count_per_row(self._row, self._hashes)

    def _share(self, rows: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, counts, len(self.n_words)) / np.maximum(
            self.n_words, 1
        )


def _count_per_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, value) pairs and their counts, truncating each value to its low bits."""
    value_bits = np.uint64(64 - ROW_BITS)
    mask = (np.uint64(1) << value_bits) - np.uint64(1)
    pairs, counts = np.unique(
        rows.astype(np.uint64) << value_bits | values & mask, return_counts=True
    )
    return (pairs >> value_bits).astype(np.int64), pairs & mask, counts
