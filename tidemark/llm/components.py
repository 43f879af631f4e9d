"""Connected components of a link table, by Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.workspace import shared_root


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links (larger end, smallest member) that connect what the given links connect."""
    if not len(a):
        return np.asarray(a, np.int64), np.asarray(b, np.int64)
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(nodes))
    while True:
        least = np.minimum(low[x], low[y])
        new = low.copy()
        for side in (x, y):
            np.minimum.at(new, low[side], least)
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == low).all():
            break
        low = new
    moved = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[moved], nodes[low[moved]]


def components(links: DataFrame) -> DataFrame:
    """Component of each linked node, for links with the columns `a` and `b`, integers or structs of them.

    Returns `node` and `component`, the smallest node that links lead to, for
    every node but those smallest ones.  Alternates the "large star" and "small
    star" steps: each node's neighbours move to its smallest neighbour, first
    the larger ones, then the smaller ones, until every component is a star.
    Links are pre-aggregated per node, so a node with many links is no hot key,
    and each round is checkpointed, which cuts the lineage.  Links with a null
    end and links from a node to itself are left out.
    """
    shared_root(links.sparkSession)  # sets the checkpoint folder
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a != b").distinct()
    before = None
    while True:
        pairs = pairs.checkpoint()
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.union(least.select("u", "m")).distinct()
