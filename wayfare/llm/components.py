"""Connected components of a link table, as alternating large-star and small-star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    `links` has two long columns, a and b. Returns (node, root) for nodes with
    a link to another node. Each step writes the links to the checkpoint
    folder, so a lost executor costs no more than that step; only a count and a
    checksum reach the driver.
    """
    ends = F.col("a") != F.col("b")
    stars = links.where(ends).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, seen = _written(stars)
    while seen[0]:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where(ends)
        stars, now = _written(smaller.union(least.select("a", F.col("m").alias("b"))).distinct())
        if now == seen:
            break
        seen = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _written(links: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    links = links.checkpoint()
    row = links.agg(F.count("*"), F.coalesce(F.expr("bit_xor(xxhash64(a, b))"), F.lit(0))).first()
    return links, (row[0], row[1])


def spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable node of each of n nodes, for the links a[i] - b[i] of one task."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after
