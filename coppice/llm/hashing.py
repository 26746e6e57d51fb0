"""Vectorized tokenization and hashing helpers for operators that process Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 21
SLICE_ROWS = 512
GOLDEN_RATIO = 0x9E3779B97F4A7C15


class EncodedWords(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts. ``codes`` holds indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the size of their ``text`` column, to keep per-word arrays small."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        weights = np.maximum(sizes, SLICE_BYTES // SLICE_ROWS)
        starts = np.flatnonzero(run_start_mask(start_offsets(weights) // SLICE_BYTES))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    batch_fn: Callable[[pa.Array], list[pa.Array]], text: Column, schema: str
) -> Column:
    """Build a struct column by applying ``batch_fn``, which returns one array per field, to small batches of texts."""
    field_names = StructType.fromDDL(schema).names

    @arrow_udf(schema)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(batch_fn(batch["text"]), field_names)
                for batch in slices
            ]
        )

    return map_texts_udf(text)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finalizer as a seeded pseudo-random permutation of 64-bit integers."""
    mixed = values + np.uint64((seed + 1) * GOLDEN_RATIO % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def rolling_hashes(word_hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the window of ``width`` words starting at each position. Trailing windows are zero-padded."""
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    sums = np.zeros(len(word_hashes), np.uint64)
    for offset, factor in enumerate(
        mix64(np.arange(width, dtype=np.uint64), seed) | np.uint64(1)
    ):
        sums += padded[offset : offset + len(word_hashes)] * factor
    return mix64(sums)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes uniformly to buckets in ``[0, n_buckets)`` using their upper 32 bits."""
    return (((hashes >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)).astype(
        np.int64
    )


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each list's start offset in a flattened array, given the list lengths."""
    return np.cumsum(counts, dtype=np.int64) - counts


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened array, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each ``(start, count)`` pair."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start
