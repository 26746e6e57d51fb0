"""Exact-size pseudo-random splits that avoid sorting or shuffling the table.

Each row's key is hashed with the seed, so an exact split reduces to finding the cutoff hash at which
each split ends. Hashes are uniformly distributed, so each cutoff lies in a narrow, predictable band,
and only the rows in that band need to be ranked. The result depends only on the keys and the seed.
Use a different seed to subdivide an existing split.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    get,
    inline,
    lit,
    when,
)

from coppice.functions.columns import sum_of
from coppice.functions.randomness import Seed, random_bits
from coppice.operators.keys import join_by_group
from coppice.support.bounded import collect_bounded, create_local_df

LOWEST_TICKET = -(2**63)
HIGHEST_TICKET = 2**63 - 1
# Half-width of the band, in multiples of sqrt(n) rows. By the Dvoretzky-Kiefer-Wolfowitz
# inequality, the cutoff hash falls outside the band with probability below 2 * exp(-50).
BAND_WIDTH_FACTOR = 5
_BANDS_TYPE = "array<struct<stratum: int, rank: bigint, low: bigint, high: bigint>>"

# Maps the row counts of the strata to a list of split sizes per stratum.
PartSizes = Callable[[list[int]], list[list[int]]]


def apportion(sample_size: int, counts: Sequence[int]) -> list[int]:
    """Allocate ``sample_size`` proportionally to ``counts`` by the largest remainder method, breaking ties by index."""
    total = sum(counts)
    if total == 0:
        return [0] * len(counts)
    quotas = [sample_size * count // total for count in counts]
    by_remainder = sorted(
        range(len(counts)), key=lambda i: -(sample_size * counts[i] % total)
    )
    for i in by_remainder[: sample_size - sum(quotas)]:
        quotas[i] += 1
    return quotas


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}")


def _allocate_sample_sizes(fraction: float, counts: Sequence[int]) -> list[int]:
    return apportion(math.floor(fraction * sum(counts)), counts)


def two_way_split(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float,
    seed: Seed,
    stratify_by: str | None = None,
    split_names: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Add a ``split`` column: the first name for exactly ``floor(fraction * n)`` rows, the second for the rest."""
    _validate_fraction(fraction)

    def get_split_sizes(counts):
        return [
            [n_first, count - n_first]
            for n_first, count in zip(_allocate_sample_sizes(fraction, counts), counts)
        ]

    return assign_splits(
        df, keys, seed, stratify_by, get_split_sizes, "split", split_names
    )


def holdout_split(
    df: DataFrame, keys: Sequence[str], test_fraction: float, seed: Seed
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly ``ceil(test_fraction * n)`` rows, ``train`` for the rest."""
    _validate_fraction(test_fraction)

    def get_split_sizes(counts):
        return [
            [count - math.ceil(test_fraction * count), math.ceil(test_fraction * count)]
            for count in counts
        ]

    return assign_splits(
        df, keys, seed, None, get_split_sizes, "split", ("train", "test")
    )


def three_way_split(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float,
    seed: Seed,
    stratify_by: str | None = None,
) -> DataFrame:
    """Add a ``split`` column: hold out ``test``, then split ``train`` from ``validation`` by the same fraction."""
    _validate_fraction(fraction)

    def get_split_sizes(counts):
        rest = _allocate_sample_sizes(fraction, counts)
        return [
            [t, r - t, count - r]
            for t, r, count in zip(_allocate_sample_sizes(fraction, rest), rest, counts)
        ]

    return assign_splits(
        df,
        keys,
        seed,
        stratify_by,
        get_split_sizes,
        "split",
        ("train", "validation", "test"),
    )


def stratified_folds(
    df: DataFrame, keys: Sequence[str], label: str, n_folds: int, seed: Seed
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most one, both per label and overall."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")

    def get_fold_sizes(counts):
        # Allocate rows round-robin: each label continues from the fold where the previous label stopped.
        return [
            [
                count // n_folds + ((fold - offset) % n_folds < count % n_folds)
                for fold in range(n_folds)
            ]
            for count, offset in zip(counts, accumulate(counts, initial=0))
        ]

    return assign_splits(
        df, keys, f"folds/{seed}", label, get_fold_sizes, "fold", range(n_folds)
    )


def assign_splits(
    df: DataFrame,
    keys: Sequence[str],
    seed: Seed,
    stratify_by: str | None,
    get_split_sizes: PartSizes,
    output_column: str,
    names: Sequence,
) -> DataFrame:
    """Divide each stratum into named splits of the given sizes. ``keys`` must uniquely identify each row.

    ``get_split_sizes`` receives the row counts in ascending stratum order, nulls last. The input is scanned three
    times (twice for the key and stratum columns only), so pass a stored table rather than an expensive plan.
    """
    stratum = col(stratify_by) if stratify_by else lit(0)
    hashed = df.withColumns(
        {"_stratum": stratum, "_ticket": random_bits(f"split/{seed}", *keys)}
    )
    count_by_stratum = dict(
        collect_bounded(hashed.groupBy("_stratum").count(), "strata")
    )
    # Match Spark's ordering, but with nulls last. NaN (detected by value != value) sorts after all numbers.
    strata = sorted(
        count_by_stratum, key=lambda value: (value is None, value != value, value)
    )
    counts = [count_by_stratum[value] for value in strata]
    # Each cut point is (stratum index, rank of the split's last row).
    cut_points = [
        [(i, rank) for rank in accumulate(sizes[:-1])]
        for i, sizes in enumerate(get_split_sizes(counts))
    ]

    def with_stratum_values(values: list, name: str, data_type: str) -> DataFrame:
        if stratify_by is None:
            value_df = create_local_df(
                df.sparkSession, zip(values), f"{name} {data_type}"
            )
            return hashed.withColumn(name, value_df.scalar())
        schema = f"_stratum {df.schema[stratify_by].dataType.simpleString()}, {name} {data_type}"
        lookup_df = create_local_df(df.sparkSession, zip(strata, values), schema)
        return join_by_group(hashed, broadcast(lookup_df), ["_stratum"])

    bands = [
        [
            (i, rank, *_hash_bounds_for_rank(rank, counts[i]))
            for i, rank in set(cuts)
            if rank > 0
        ]
        for cuts in cut_points
    ]
    hash_by_cut = _find_cutoff_hashes(
        with_stratum_values(bands, "_bands", _BANDS_TYPE), n_cuts=sum(map(len, bands))
    )
    # A cut point at rank 0 has no cutoff hash, so every row falls after it.
    cutoffs = [[hash_by_cut.get(cut) for cut in cuts] for cuts in cut_points]
    split_index = sum_of(
        when(col("_ticket") <= get("_ends", i), 0).otherwise(1)
        for i in range(len(names) - 1)
    )
    assigned = with_stratum_values(cutoffs, "_ends", "array<bigint>").withColumn(
        output_column, get(lit(list(names)), split_index)
    )
    return assigned.drop("_stratum", "_ticket", "_ends")


def _hash_bounds_for_rank(rank: int, count: int) -> tuple[int, int]:
    """Return lower and upper confidence bounds for the ``rank``-th smallest of ``count`` hashes."""
    half_width = math.ceil(BAND_WIDTH_FACTOR * math.sqrt(count)) + 1
    low, high = (
        LOWEST_TICKET + 2**64 * bound // count
        for bound in (rank - half_width, rank + half_width)
    )
    return max(low, LOWEST_TICKET), min(high, HIGHEST_TICKET)


def _find_cutoff_hashes(df: DataFrame, n_cuts: int) -> dict[tuple[int, int], int]:
    """Return the cutoff hash for each band's (stratum, rank). Rows below a band are counted but not ranked."""
    candidates = df.select("_ticket", inline("_bands")).where(
        col("_ticket") <= col("high")
    )
    hash_in_band = when(col("_ticket") >= col("low"), col("_ticket"))
    counts = candidates.groupBy("stratum", "rank", hash_in_band.alias("ticket")).count()
    window = Window.partitionBy("stratum", "rank").orderBy(asc_nulls_first("ticket"))
    matches = counts.withColumn("place", F.sum("count").over(window)).where(
        "place = rank AND ticket IS NOT NULL"
    )
    hash_by_cut = {
        (row.stratum, row.rank): row.ticket
        for row in collect_bounded(matches, "cuts", n_cuts)
    }
    if len(hash_by_cut) < n_cuts:
        raise ValueError(
            "Cannot cut: rows have the same key, or were already chosen by a split with the same seed"
        )
    return hash_by_cut
