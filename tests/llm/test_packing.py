import random
from collections import Counter, defaultdict
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coppice.llm import tokens
from coppice.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from coppice.llm.queries import VOCABULARY_FILE
from coppice.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.comparing import assert_rows_equal
from tests.llm.inventing import (
    DOCS_SCHEMA,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LENGTHS_SCHEMA = "doc_id bigint, start bigint, length bigint"


def unpack_token_ids(packed):
    return np.frombuffer(packed, TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize(
    "name, apart", [(VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_regardless_of_cache_state(name, apart, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_MEMORY_BYTES", 30_000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    fragments = [
        " Ab",
        "Éßÿ",
        ", ",
        *"aBé1'sΣ.!́  \x1c\x00😀漢 \n\t",
        "'ll",
        "<|endoftext|>",
        "ᄀ",
        "ᅡ",
    ]
    texts = [text or "" for _, text in edge_case_documents()] + [
        "".join(rng.choices(fragments, k=30)) for _ in range(500)
    ]
    encoder = Encoder(tokenizer.to_str())
    assert encoder.encodes_words_apart == apart
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        unpack_token_ids(ids)
        for batch in batched(texts, 20)
        for ids in encoder.encode(pa.array(batch))
    ] == expected


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_patterns_cover_all_pieces_and_match_worst_fit_decreasing(histogram):
    patterns = plan_patterns(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.used == sum(length * n for length, n in pattern.runs) <= 32
        packed_counts.update(
            {length: n * pattern.n_sequences for length, n in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)

    bins = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        bins = sorted(
            [bins[0] + length, *bins[1:]]
            if bins and bins[0] + length <= 32
            else [*bins, length]
        )
    assert bins == sorted(
        pattern.used for pattern in patterns for _ in range(pattern.n_sequences)
    )


def test_plan_size_is_independent_of_piece_count():
    assert [
        (p.runs, p.n_sequences) for p in plan_patterns({5: 10**12, 3: 10**12}, 8)
    ] == [(((5, 1), (3, 1)), 10**12)]


def test_documents_round_trip_through_padded_sequences(frame):
    docs = edge_case_documents() + [
        (n, generate_text(n, n % 90)) for n in range(1, 300)
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(frame(DOCS_SCHEMA, docs)),
        resolve_tokenizer_path(VOCABULARY_FILE),
        256,
        end_id=1,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 256)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 256, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual, lengths = [], defaultdict(list)
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == sum(lengths[piece.sequence_id]) and piece["a.b"] == "a.b"
        lengths[piece.sequence_id].append(piece.length)
        ids = unpack_token_ids(sequences[piece.sequence_id].ids)[
            piece.offset : piece.offset + piece.length
        ]
        actual.append((piece.doc_id, piece.start, piece.doc_tokens, ids))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    tokenized_docs = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in docs
    ]
    expected = [
        (n, start, len(ids), ids[start : start + 256])
        for n, ids in tokenized_docs
        for start in range(0, len(ids), 256)
    ]
    assert_rows_equal(actual, expected)

    for sequence_id, sequence in sequences.items():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 256 - sequence.n_tokens
        assert (
            sequence.n_tokens == sum(lengths[sequence_id])
            and unpack_token_ids(sequence.ids)[sequence.n_tokens :] == [7] * padding
        )
    assert sum(row.n_tokens for row in sequences.values()) > 0.98 * 256 * len(sequences)


def test_equal_lengths_and_duplicate_rows_get_unique_positions_regardless_of_partitioning(
    frame,
):
    pieces_df = frame(
        LENGTHS_SCHEMA, [(n, 0, 2) for n in range(396)] + [(None, 0, 2)] * 4
    )
    packed_rows = pack_pieces(pieces_df, 8).collect()
    assert sorted(row[3:] for row in packed_rows) == [
        (sequence_id, offset) for sequence_id in range(100) for offset in (0, 2, 4, 6)
    ]
    assert_rows_equal(pack_pieces(pieces_df.repartition(3), 8), packed_rows)


def test_oversized_piece_raises_value_error(frame):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(frame(LENGTHS_SCHEMA, [(1, 0, 9)]), 8)


def test_empty_input_produces_no_sequences(frame):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            frame(DOCS_SCHEMA, []),
            resolve_tokenizer_path(VOCABULARY_FILE),
            2048,
            end_id=1,
        )
    )
    assert packed_df.collect() == [] and assemble_sequences(packed_df).collect() == []
