"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with fewer links: each node linked to the smallest node
    of its component, for links held in memory."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        for at in (label[i], label[j], i, j):
            np.minimum.at(new, at, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    member = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[member], nodes[label[member]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node that has
    a link to another; ``links`` has two columns of ids.

    Large-star and small-star steps alternate until nothing changes: every node
    moves its larger neighbours, then its smaller ones, to the smallest it knows.
    A node with many links is only ever aggregated and joined, never gathered.
    """
    a, b = links.columns
    edges = materialize(_clean(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))))
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = _clean(both.join(least, F.col("high") == F.col("node")).where("low > high")
                       .select(F.col("low").alias("high"), F.col("least").alias("low")))
        large = materialize(large)
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        joined = large.join(least, F.col("high") == F.col("node"))
        edges = materialize(_clean(
            joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))))
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _clean(edges: DataFrame) -> DataFrame:
    return edges.where("high != low").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
