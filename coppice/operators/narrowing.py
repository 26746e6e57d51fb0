"""Prefilter a large table map-side by a batch's join keys to reduce the shuffle in a subsequent join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from coppice.functions.columns import unique_column_name

# The filter is broadcast as one row per 64-bit word, which takes about 160 MB at this limit.
MAX_WORDS = 1 << 22
BITS_PER_KEY = 4
# At this load the false positive rate reaches 50%, and the filter is no longer worth its cost.
MAX_KEYS_PER_WORD = 30


def bloom_prefilter(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a table to the keys in a batch, allowing false positives. The table is not shuffled.

    Uses a blocked Bloom filter of bounded size, with each key's bits in one word. The false positive rate is about
    1 in 5,000 up to 4 million keys, and 1 in 40 at 30 million. Above about 125 million keys the table is returned
    unfiltered. The batch is read twice, so it should be materialized.
    """
    n_keys = batch.count()
    if n_keys > MAX_WORDS * MAX_KEYS_PER_WORD:
        return table
    key_hash = xxhash64(*(col(key).cast(batch.schema[key].dataType) for key in keys))
    word_index = pmod(
        shiftright(key_hash, 6 * BITS_PER_KEY), lit(min(max(n_keys, 1), MAX_WORDS))
    )
    bit_offsets = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    index_col, bits_col = (
        unique_column_name(name, table.columns) for name in ("_word", "_bits")
    )
    words = batch.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    return table.join(
        broadcast(words),
        (word_index == col(index_col)) & (mask.bitwiseAND(col(bits_col)) == mask),
        "semi",
    )
