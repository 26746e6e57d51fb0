"""Connected components of a graph given as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr, posexplode

from coppice.operators.skew import find_hot_keys, salted_join
from coppice.support.bounded import broadcast_if_small
from coppice.support.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable from it.

    ``edges`` must be materialized and have two non-null columns. The smallest node of each component is omitted from
    the output. Each partition is first contracted to stars. While any stars overlap, joins across partitions roughly
    halve every path and the partitions are contracted again.
    """
    edges = edges.toDF("node", "parent")
    while True:
        n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
        stars = materialize(
            edges.repartition(n_tasks).mapInArrow(
                _contract_partition, "node bigint, parent bigint"
            ),
            "stars",
        )
        if not _stars_overlap(stars):
            return stars.toDF("node", "component")
        edges = materialize(_shortcut_paths(stars), "links")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = df.join(broadcast_if_small(components), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each node directly at the smallest node reachable from it within the partition."""
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([batch["node"], batch["parent"]] for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "parent": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _stars_overlap(stars: DataFrame) -> bool:
    """Check whether any node has multiple parents, or both a parent and a child."""
    endpoints = stars.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    return (
        not endpoints.groupBy("end")
        .agg(expr("max(is_child) = 1 AND count(*) > 1 AS shared"))
        .where("shared")
        .isEmpty()
    )


def _shortcut_paths(edges: DataFrame) -> DataFrame:
    """Link each node's other parents to its smallest parent, and point the node at that parent's smallest parent."""
    hot_keys = find_hot_keys(
        edges.select(explode(array("node", "parent")).alias("end")), ["end"]
    )
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    parent_edges = salted_join(
        edges, min_parents, ["node"], spread_by=["parent"], hot=hot_keys
    ).where("parent != lowest")
    shortcuts = salted_join(
        min_parents,
        min_parents.toDF("lowest", "above"),
        ["lowest"],
        "left",
        spread_by=["node"],
        hot=hot_keys,
    )
    return shortcuts.selectExpr("node", "coalesce(above, lowest) AS parent").union(
        parent_edges.select("parent", "lowest")
    )
