"""Connected components, inside one array and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscreen.llm.common import staged


def forest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """Smallest node that each of ``nodes`` nodes reaches over the links ``a``-``b``."""
    root = np.arange(nodes)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return root


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``) that isn't its component's smallest.

    Alternating star contractions: each node's larger, then smaller, neighbours
    are linked to its smallest neighbour, until only stars remain.  This takes
    a number of rounds that grows with the logarithm of the component size.
    Each round is written to the shared folder.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "component-links")
    signature = None
    while signature != (signature := _signature(edges)):
        both = edges.union(edges.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("root"))
        large = staged(large.where("node <> root").distinct(), "component-large")
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        small = (large.join(least, "node").select(F.col("root").alias("node"), F.col("m").alias("root"))
                 .union(least.select("node", "m")))
        edges = staged(small.where("node <> root").distinct(), "component-small")
    return edges


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
