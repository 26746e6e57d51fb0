"""Fast similarity sketches of word shingles (Dahlgaard, Knudsen and Thorup, 2017).

Two sketches match in a coordinate with a probability equal to the Jaccard similarity of their sets, and the number
of matches satisfies the Chernoff bounds of independent MinHashes. A sketch of ``t`` coordinates costs about
``t log t + n`` hashes for ``n`` shingles, rather than ``t * n``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.llm.hashing import (
    hash_to_bucket,
    start_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    mix64,
    split_words,
)

EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles of ``width`` words. A shorter text forms a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's ``shingle_set`` and the shingle count per text."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's single shingle does not extend into the next text.
    starts = start_offsets(words.counts + width)
    padded_hashes = np.zeros((words.counts + width).sum(), np.uint64)
    padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = rolling_hashes(padded_hashes, width)[concat_ranges(starts, counts)]
    for start, count in zip(start_offsets(counts), counts):
        shingles[start : start + count].sort()
    text_indices = parent_indices(counts)
    distinct_mask = run_start_mask(text_indices, shingles)
    return shingles[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )


def compute_similarity_sketches(
    elements: np.ndarray, set_sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute one sketch per set from the sets' concatenated elements.

    Each round hashes every element to a bin, which keeps its minimum value; earlier rounds take precedence. A set is
    skipped once all its bins are filled. After ``n_bins`` rounds, each further round assigns all elements to one fixed
    bin, so even a single-element set fills every coordinate. An empty set's coordinates remain ``EMPTY_BIN``.
    """
    sketches = np.full((len(set_sizes), n_bins), EMPTY_BIN)
    active_sets = np.flatnonzero(set_sizes)
    for round_index in range(2 * n_bins):
        if not len(active_sets):
            break
        hashes = mix64(elements, round_index)
        bins = (
            hash_to_bucket(hashes, n_bins)
            if round_index < n_bins
            else round_index - n_bins
        )
        values = (hashes & np.uint64(2**48 - 1)) | np.uint64(round_index << 48)
        np.minimum.at(
            sketches.reshape(-1),
            np.repeat(active_sets * n_bins, set_sizes[active_sets]) + bins,
            values,
        )
        has_empty_bins = sketches[active_sets].max(axis=1) == EMPTY_BIN
        elements = elements[np.repeat(has_empty_bins, set_sizes[active_sets])]
        active_sets = active_sets[has_empty_bins]
    return sketches


def compute_lsh_buckets(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute an LSH bucket for each sketch and band by hashing the band's index and coordinates."""
    buckets = np.arange(n_bands, dtype=np.uint64)
    for coordinates in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        buckets = mix64(buckets) ^ coordinates
    return buckets.view(np.int64)
