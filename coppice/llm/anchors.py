"""Executor-side steps of duplicate substring detection: fingerprinting document chunks and matching within shards.

Fingerprints are shuffled as packed binary, one row per chunk and shard. See ``substrings`` for the full job.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from coppice.llm.hashing import (
    hash_to_bucket,
    start_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    split_words,
)

# Sentinel for a null id, chosen so that those documents sort last.
NO_ID = np.iinfo(np.int64).max

PROBES_SCHEMA = "chunk int, shard int, blocks binary, probes binary"
HITS_SCHEMA = "chunk int, shard int, hits binary"
CLAIMS_SCHEMA = (
    "chunk int, shard int, fingerprints binary, doc_ids binary, starts binary"
)
SOURCES_SCHEMA = "chunk int, shard int, doc_ids binary, starts binary"
REPEATS_TYPE = "array<struct<start: bigint, length: bigint, source_id: bigint, source_start: bigint>>"


class Chunk:
    """A batch of documents sorted by id, with their word hashes flattened into one array."""

    def __init__(self, documents: pa.Table, window: int):
        self.documents = documents.sort_by("doc_id")
        self.window = window
        # Largest block size for which every window contains a full aligned block, regardless of its offset.
        self.block = (window + 1) // 2
        self.texts = self.documents["text"].combine_chunks()
        self.doc_ids = self.documents["doc_id"].fill_null(NO_ID).to_numpy()
        words = split_words(self.texts)
        self.words = words.hashes()
        self.n_words = words.counts
        self.row = parent_indices(self.n_words)
        self.offset = concat_ranges(np.zeros_like(self.n_words), self.n_words).astype(
            np.int32
        )

    def probes(self, n_shards: int) -> pa.Table:
        """Return keys for the aligned blocks and all other n-grams of that size. Blocks also probe each other."""
        keys = self._keys(n_shards)
        in_bounds = self._fits(self.block)
        blocks = np.sort(keys[in_bounds & self._aligned])
        probes = np.sort(keys[in_bounds & ~self._aligned])
        # Keep at most two copies of each block, which is enough to detect a duplicate.
        blocks = np.delete(blocks, np.flatnonzero(blocks[2:] == blocks[:-2]))
        probes = probes[run_start_mask(probes)]
        return self._by_shard(
            blocks=(blocks >> 32, blocks.astype(np.uint32)),
            probes=(probes >> 32, probes.astype(np.uint32)),
        )

    def claims(self, shard_results: pa.Table, n_shards: int) -> pa.Table:
        """Return this chunk's first occurrence of each distinct window around a matched block."""
        positions, shards, fingerprints = self._extended_hits(shard_results, n_shards)
        is_first = run_start_mask(shards, fingerprints)
        positions = positions[is_first]
        shards = shards[is_first]
        return self._by_shard(
            fingerprints=(shards, fingerprints[is_first]),
            doc_ids=(shards, self.doc_ids[self.row[positions]]),
            starts=(shards, self.offset[positions]),
        )

    def repeats(self, shard_results: pa.Table, n_shards: int) -> pa.ListArray:
        """Return duplicate spans per document, merging consecutive windows whose first occurrences are consecutive."""
        positions, source_ids, source_starts = self._repeated_windows(
            shard_results, n_shards
        )
        idx = np.arange(len(positions))
        run_starts = np.flatnonzero(
            run_start_mask(
                self.row[positions], positions - idx, source_ids, source_starts - idx
            )
        )
        fields = {
            "start": self.offset[positions[run_starts]].astype(np.int64),
            "length": np.diff(run_starts, append=len(positions)) + self.window - 1,
            "source_id": pa.array(
                source_ids[run_starts], mask=source_ids[run_starts] == NO_ID
            ),
            "source_start": source_starts[run_starts].astype(np.int64),
        }
        list_offsets = np.searchsorted(
            self.row[positions[run_starts]], np.arange(len(self.texts) + 1)
        )
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
        )

    @cached_property
    def _aligned(self) -> np.ndarray:
        return self.offset % self.block == 0

    def _fits(self, width: int) -> np.ndarray:
        return self.offset + width <= self.n_words[self.row]

    def _keys(self, n_shards: int) -> np.ndarray:
        """Return a key (shard plus 32 hash bits) for each block-sized n-gram. Collisions only affect performance."""
        hashes = rolling_hashes(self.words, self.block)
        return hash_to_bucket(hashes, n_shards) << 32 | hashes.astype(np.uint32)

    def _extended_hits(
        self, shard_results: pa.Table, n_shards: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return position, shard and fingerprint of windows whose first full block matched, sorted by the last two."""
        hits, counts = _unpack(shard_results["hits"], np.uint32)
        hit_keys = np.sort(
            np.repeat(shard_results["shard"].to_numpy().astype(np.int64), counts) << 32
            | hits
        )
        blocks = np.flatnonzero(self._fits(self.block) & self._aligned)
        anchors = blocks[_isin_sorted(self._keys(n_shards)[blocks], hit_keys)]
        lookback = np.minimum(self.offset[anchors], self.block - 1)
        positions = concat_ranges(anchors - lookback, lookback + 1)
        positions = positions[self._fits(self.window)[positions]]
        shards = hash_to_bucket(
            rolling_hashes(self.words, self.window, seed=1)[positions], n_shards
        )
        fingerprints = rolling_hashes(self.words, self.window, seed=2)[positions]
        order = np.lexsort((fingerprints, shards))
        return positions[order], shards[order], fingerprints[order]

    def _repeated_windows(
        self, shard_results: pa.Table, n_shards: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted positions of duplicate windows, with the doc id and offset of each first occurrence."""
        shard_results = shard_results.sort_by("shard")
        positions, shards, fingerprints = self._extended_hits(shard_results, n_shards)
        candidate_idx = np.cumsum(run_start_mask(shards, fingerprints)) - 1
        source_ids = _unpack(shard_results["doc_ids"], np.int64)[0][candidate_idx]
        source_starts = _unpack(shard_results["starts"], np.int32)[0][candidate_idx]
        in_earlier_document = source_ids < self.doc_ids[self.row[positions]]
        first_in_document = run_start_mask(candidate_idx, self.row[positions])
        local_starts = self.offset[positions[first_in_document]][
            np.cumsum(first_in_document) - 1
        ]
        source_starts = np.where(in_earlier_document, source_starts, local_starts)
        duplicate_idx = np.flatnonzero(in_earlier_document | ~first_in_document)
        duplicate_idx = duplicate_idx[np.argsort(positions[duplicate_idx])]
        return (
            positions[duplicate_idx],
            source_ids[duplicate_idx],
            source_starts[duplicate_idx],
        )

    def _by_shard(self, **columns: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        """Pack columns into one row per shard. Each column is a ``(shard_ids, values)`` pair sorted by shard."""
        shards = np.unique(
            np.concatenate(
                [
                    shard_ids[run_start_mask(shard_ids)]
                    for shard_ids, _ in columns.values()
                ]
            )
        )
        packed = {
            name: _pack(
                values,
                np.diff(np.searchsorted(shard_ids, shards), append=len(shard_ids)),
            )
            for name, (shard_ids, values) in columns.items()
        }
        chunk = pa.repeat(self.documents["chunk"][0], len(shards))
        return pa.table({"chunk": chunk, "shard": shards.astype(np.int32), **packed})


def find_hits(shard: pa.Table) -> pa.Table:
    """Return, for each chunk, the blocks that also occur elsewhere in the corpus."""
    blocks, counts = _unpack(shard["blocks"], np.uint32)
    unique_blocks, inverse, n_copies = np.unique(
        blocks, return_inverse=True, return_counts=True
    )
    is_hit = (
        (n_copies > 1)
        | _isin_sorted(unique_blocks, np.sort(_unpack(shard["probes"], np.uint32)[0]))
    )[inverse]
    hits = _pack(
        blocks[is_hit],
        np.bincount(parent_indices(counts)[is_hit], minlength=len(counts)),
    )
    return shard.select(["chunk", "shard"]).append_column("hits", hits)


def find_sources(shard: pa.Table) -> pa.Table:
    """Resolve each candidate window from ``Chunk.claims`` to its first occurrence in the corpus."""
    fingerprints, counts = _unpack(shard["fingerprints"], np.uint64)
    doc_ids = _unpack(shard["doc_ids"], np.int64)[0]
    starts = _unpack(shard["starts"], np.int32)[0]
    order = np.lexsort((starts, doc_ids, fingerprints))
    is_first = run_start_mask(fingerprints[order])
    source_idx = np.empty_like(order)
    source_idx[order] = order[is_first][np.cumsum(is_first) - 1]
    result = shard.select(["chunk", "shard"]).append_column(
        "doc_ids", _pack(doc_ids[source_idx], counts)
    )
    return result.append_column("starts", _pack(starts[source_idx], counts))


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, values, "right") > np.searchsorted(
        sorted_keys, values, "left"
    )


def _pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    buffers = (
        values[start : start + count].tobytes()
        for start, count in zip(start_offsets(counts), counts)
    )
    return pa.array(buffers, pa.binary())


def _unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array and per-row value counts. Nulls are treated as empty."""
    buffers = packed.fill_null(b"").to_pylist()
    counts = (
        np.fromiter(map(len, buffers), np.int64, len(buffers))
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(buffers), dtype), counts
