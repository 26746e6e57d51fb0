"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import Model

from coppice.llm.corpus import text_or_empty
from coppice.llm.hashing import (
    hash_strings,
    parent_indices,
    concat_ranges,
    slice_batches,
    split_words,
)

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
EMPTY_BINARY = pa.scalar(b"", pa.large_binary())
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
MAX_MEMORY_BYTES = 128 << 20
# A plain word consists of Latin-1 letters with optional trailing punctuation.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION_MARKS = '.,;:!?)"#$%&*'
PLAIN_WORD_PATTERN = re.compile(f"([{LETTERS}]+)([{PUNCTUATION_MARKS}]*)")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenCache:
    """Cache of token ids by word. Flat arrays use about 50 bytes per word, compared with 160 for a dict."""

    def __init__(self):
        self._words = pa.array([""], pa.string())
        self._ids = pa.array([b""], pa.large_binary())
        # Word hashes in ascending order, and their corresponding indices into the word array.
        self._hashes = hash_strings(self._words)
        self._places = np.zeros(1, np.int32)

    @property
    def n_bytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self._words, self._ids, self._hashes, self._places)
        )

    def ids_of(self, words: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
        """Look up token ids for an array of distinct words, encoding and caching any misses."""
        words, hashes = words.cast(pa.string()), hash_strings(words)
        order = hashes.argsort()
        insertion_points = self._hashes.searchsorted(hashes[order])
        cache_indices = np.empty(len(words), np.int32)
        cache_indices[order] = self._places.take(insertion_points, mode="clip")
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )[order]
        if len(miss_indices := order[is_miss]):
            cache_indices[miss_indices] = len(self._words) + np.arange(
                len(miss_indices)
            )
            new_ids = pa.array(
                map(encode, words.take(miss_indices).to_numpy(zero_copy_only=False)),
                pa.large_binary(),
            )
            self._ids, self._words, self._hashes, self._places = (
                pa.concat_arrays([self._ids, new_ids]),
                pa.concat_arrays([self._words, words.take(miss_indices)]),
                np.insert(
                    self._hashes, insertion_points[is_miss], hashes[miss_indices]
                ),
                np.insert(
                    self._places, insertion_points[is_miss], cache_indices[miss_indices]
                ),
            )
        return self._ids.take(cache_indices)


class Encoder:
    """Encodes texts with a Hugging Face tokenizer, without adding special tokens.

    Some tokenizers ignore case and whitespace, and never merge across whitespace or letter-punctuation boundaries. For
    these, a text's ids are the concatenated ids of its words, so each distinct word is encoded once and cached, which
    is several times faster. Support is detected on a few sample texts; other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._memory = WordTokenCache()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def encodes_words_apart(self) -> bool:
        if any(
            len(token["content"].split()) != 1
            for token in json.loads(self.definition)["added_tokens"]
        ):
            return False
        words = [
            "An",
            "it's",
            "12",
            "3",
            "(?",
            "漢",
            "字",
            LETTERS + PUNCTUATION_MARKS,
            *(f"Éa{mark * 3}" for mark in PUNCTUATION_MARKS),
        ]
        sample_texts = [
            separator + separator.join(words) + separator for separator in " \t\n\v\f\r"
        ]
        return self._encode_by_word(pa.array(sample_texts)) == self._encode_texts(
            sample_texts
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._encode_by_word(texts)
            if self.encodes_words_apart
            else self._encode_texts(texts.to_pylist())
        )

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        if self._memory.n_bytes > MAX_MEMORY_BYTES:
            self._memory = WordTokenCache()
        words = split_words(texts)
        ids = self._memory.ids_of(words.distinct, self._encode_word).take(words.codes)
        ids_per_text = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(words.counts)), ids
        )
        return pc.binary_join(ids_per_text, EMPTY_BINARY).to_pylist()

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_pack_ids(encoding.ids) for encoding in encodings]

    def _encode_word(self, word: str) -> bytes:
        """Encode one word, passing a plain word's letters and punctuation directly to the model.

        This fast path bypasses per-word normalization and pre-tokenization, which cost more than merging.
        """
        if not (plain_match := PLAIN_WORD_PATTERN.fullmatch(word)):
            return _pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        parts = [
            part.translate(self._spellings) for part in plain_match.groups() if part
        ]
        return _pack_ids(
            [token.id for part in parts for token in self._model.tokenize(part)]
        )

    @cached_property
    def _model(self) -> Model:
        return self.tokenizer.model

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each plain-word character to its normalized, pre-tokenized form."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        pieces_by_code = {
            ord(char): pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(char))
            for char in LETTERS + PUNCTUATION_MARKS
        }
        return {
            code: "".join(piece for piece, _ in pieces)
            for code, pieces in pieces_by_code.items()
        }


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into pieces of ``max_length`` plus any remainder.

    Each piece has a ``doc_id``, a ``start`` offset into the document's ``doc_tokens`` tokens, a ``length`` and ``ids``.
    A null or empty text produces only ``end_id``. All rows are encoded, including those with null or duplicate ids.
    Other columns are ignored. The tokenizer is read on the driver and broadcast, so executors do not need the file.
    """
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    packed_end_id = _pack_ids([end_id])
    bytes_per_id = TOKEN_ID_DTYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded = [
                ids + packed_end_id for ids in encoder.value.encode(batch["text"])
            ]
            n_tokens = np.fromiter(map(len, encoded), np.int64) // bytes_per_id
            n_pieces = (n_tokens + max_length - 1) // max_length
            rows, starts = (
                parent_indices(n_pieces),
                concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_length,
            )
            ids = [
                encoded[row][start * bytes_per_id : (start + max_length) * bytes_per_id]
                for row, start in zip(rows, starts)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": np.minimum(n_tokens[rows] - starts, max_length),
                    "doc_tokens": n_tokens[rows],
                    "ids": pa.array(ids, pa.binary()),
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECES_SCHEMA)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
