"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b: long), where
    component is the smallest node reachable.

    Alternates two steps on the table of links until it stops changing: every
    node points its larger neighbours to its smallest one, then every node
    points its smaller neighbours and itself to the smallest. The number of
    links never grows and the longest path shrinks by half or more, so a few
    passes are enough; links never leave the executors. Each pass is written
    to the shared folder, which cuts the lineage. Rows with a null end or equal
    ends are ignored; without links the result is empty.
    """
    pairs = links.where("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stored(pairs, "components")
    before = _fingerprint(pairs)
    while before[0]:
        pairs = stored(_small_star(_large_star(pairs)), "components")
        after = _fingerprint(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def join_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Groups of a local array after linking every i with its j. root holds for
    each element the index of one member of its group, the same for all."""
    a, b = root[i], root[j]
    links = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
    for x, y in links.T.tolist():
        while root[x] != x:
            x = root[x]
        while root[y] != y:
            y = root[y]
        root[max(x, y)] = min(x, y)
    while not np.array_equal(root, up := root[root]):
        root = up
    return root


def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    moved = pairs.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()
