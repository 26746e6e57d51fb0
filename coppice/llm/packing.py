"""Pack pieces into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the length histogram alone, so its size depends on the sequence length and not on
the corpus size. It is a list of patterns, each with the number of sequences that use it. A piece's sequence and
offset are then derived from its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
)

from coppice.llm.tokens import TOKEN_ID_DTYPE
from coppice.operators.ordering import BUCKET, row_numbers
from coppice.support.bounded import collect_bounded, create_local_df
from coppice.support.scratch import materialize
from coppice.support.session import parallelism

SEQUENCE_LENGTH = 2048
SLOTS_SCHEMA = "length bigint, first_rank bigint, last_rank bigint, per_sequence bigint, first_sequence bigint, base bigint"


class Pattern(NamedTuple):
    """A packing layout shared by ``n_sequences`` sequences. ``runs`` holds (piece length, piece count) pairs."""

    used: int
    runs: tuple[tuple[int, int], ...]
    n_sequences: int

    def extended(self, length: int, n_sequences: int) -> "Pattern":
        *prior_runs, (last_length, n_pieces) = self.runs
        runs = (
            (*prior_runs, (length, n_pieces + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, n_sequences)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces in descending length order to the shortest packs with room, opening new packs as needed.

    Each length splits at most one pattern or creates at most two, so there are at most ``2 * capacity`` patterns,
    each with fewer than ``sqrt(2 * capacity)`` distinct lengths.
    """
    pattern_heap: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while (
            n_remaining and pattern_heap and pattern_heap[0].used + length <= capacity
        ):
            pattern = heapq.heappop(pattern_heap)
            n_assigned = min(n_remaining, pattern.n_sequences)
            heapq.heappush(pattern_heap, pattern.extended(length, n_assigned))
            if n_assigned < pattern.n_sequences:
                heapq.heappush(
                    pattern_heap,
                    pattern._replace(n_sequences=pattern.n_sequences - n_assigned),
                )
            n_remaining -= n_assigned
        n_full_packs, remainder = divmod(n_remaining, capacity // length)
        for n_pieces, n_sequences in (
            (capacity // length, n_full_packs),
            (remainder, 1),
        ):
            if n_pieces and n_sequences:
                heapq.heappush(
                    pattern_heap,
                    Pattern(n_pieces * length, ((length, n_pieces),), n_sequences),
                )
    return sorted(pattern_heap, reverse=True)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``start`` and ``length`` (1 to ``capacity``).

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Every row gets its own position,
    including duplicate rows and rows with null ids. Ties on length are broken by a hash, so the result is independent
    of input partitioning. Existing ``sequence_id`` and ``offset`` columns are replaced and all others are preserved.
    Empty input gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(
        collect_bounded(pieces.groupBy("length").count(), "piece lengths", capacity)
    )
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    slots = broadcast(
        create_local_df(
            spark, _generate_slots(plan_patterns(histogram, capacity)), SLOTS_SCHEMA
        )
    )

    # Full-length pieces and duplicates skew the length key, so compute ranks in hash buckets.
    hashed = pieces.selectExpr("length", "struct(*) AS piece").withColumn(
        "ticket", expr("xxhash64(string(piece))")
    )
    bucketed = hashed.withColumn(
        BUCKET, shiftright("ticket", 64 - parallelism(spark).bit_length())
    )
    ranked = row_numbers(
        bucketed, ["length"], ["ticket", "piece.doc_id", "piece.start"], "rank"
    )
    return (
        ranked.join(slots, "length")
        .where("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "base + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``n_tokens``, piece start ``offsets`` and token ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two, which is its own batch shape.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _generate_slots(patterns: Sequence[Pattern]) -> Iterator[tuple]:
    """Yield a ``SLOTS_SCHEMA`` row for each run of each pattern, with the rank range of the pieces assigned to it."""
    assigned_by_length: Counter[int] = Counter()
    first_sequence = 0
    for pattern in patterns:
        base_offset = 0
        for length, n_pieces in pattern.runs:
            first_rank = assigned_by_length[length] + 1
            assigned_by_length[length] += n_pieces * pattern.n_sequences
            yield length, first_rank, assigned_by_length[
                length
            ], n_pieces, first_sequence, base_offset
            base_offset += n_pieces * length
        first_sequence += pattern.n_sequences
