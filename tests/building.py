"""Builders for small synthetic test tables."""

import datetime as dt
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.schemas import SCHEMAS

NAN, INF = math.nan, math.inf
NOON = dt.datetime(2024, 3, 1, 12)
MODEL = "species_forest"
EXPERIMENT = "/experiments/species_forest"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash("stopped by the test")


def day(number: int) -> dt.date:
    return dt.date(2024, 3, number)


def write_table(path: Path, name: str, rows) -> str:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def make_iris_rows(n: int, seed: int = 0, spread: float = 0.3) -> list[tuple]:
    """Generate rows of four features and a class label. Every feature of class c has mean 2 + 2c."""
    noise = np.random.default_rng(seed).normal(0, spread, (n, 4))
    return [(*(2 + 2 * (i % 3) + noise[i]).tolist(), i % 3) for i in range(n)]


def observation(key, date, value=1.0, hour=0) -> tuple:
    return key, date, hour, value, value, value, value


def feature_row(key, date, value=1.0, hour=0) -> tuple:
    return key, hour, date, value, value, value, value


def arrival(number, timestamp, value=1.0, target=0) -> tuple:
    return number, 1, timestamp, value, value, value, value, target


def history(n: int = 120) -> dict[str, list]:
    """Generate four days of observations with separable classes, plus their labels and features."""
    rows = [
        (f"k{i}", day(1 + i % 4), sample[:4], sample[4])
        for i, sample in enumerate(make_iris_rows(n))
    ]
    return {
        "raw_data": [(key, date, 0, *values) for key, date, values, _ in rows],
        "raw_labels": [(key, 0, target) for key, _, _, target in rows],
        "feature_store": [
            (key, 0, date, *(2 * value for value in values))
            for key, date, values, _ in rows
        ],
    }


def leaf(*probabilities) -> tuple:
    return None, None, None, None, list(probabilities)


def split_node(feature, threshold, left, right) -> tuple:
    return feature, threshold, left, right, None


# The "good" forest separates the classes in `history`; "poor" always predicts class 0.
TREES = [
    (
        1,
        "good",
        [
            split_node("pl_norm", 6.0, 1, 2),
            leaf(1, 0, 0),
            split_node("pl_norm", 10.0, 3, 4),
            leaf(0, 1, 0),
            leaf(0, 0, 1),
        ],
    ),
    (2, "poor", [leaf(1, 0, 0)]),
]


def version(number, source="good", run_id=None, name=MODEL) -> tuple:
    return name, number, run_id, source, NOON, None, None


def stage_event(seq, number, stage, name=MODEL) -> tuple:
    return seq, name, number, stage, NOON


def log(*entries, experiment=EXPERIMENT) -> list[tuple]:
    """Build sequential run log rows from ``(run_id, kind, key, value)`` entries."""
    return [
        (
            seq,
            run_id,
            experiment,
            kind,
            key,
            *((None, value) if kind == "metric" else (value, None)),
            NOON,
        )
        for seq, (run_id, kind, key, value) in enumerate(entries)
    ]
