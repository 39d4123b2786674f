"""Near-duplicate embeddings by cosine, found by a subspace pigeonhole join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.components import connected_components, join_groups
from sensorium.llm.tables import stored
from sensorium.session import ship_package
from sensorium.sources.tables import read_table

MIN_COSINE = 0.93
BLOCK_DIMENSIONS = 16
# Vectors of one label are dealt into parts of about this many, and every two
# parts are compared on their own.
PART_ROWS = 8192
QUERY_ROWS = 256
VERIFY_PAIRS = 1 << 16
# Slack for rounding in the candidate search; candidates are verified exactly.
SLACK = 1e-5


def candidate_mask(queries: np.ndarray, others: np.ndarray, blocks: list[np.ndarray], budgets: np.ndarray) -> np.ndarray:
    """Pairs whose squared distance in at least one block of coordinates is within
    that block's budget."""
    mask = np.zeros((len(queries), len(others)), bool)
    for columns, budget in zip(blocks, budgets):
        a, b = queries[:, columns], others[:, columns]
        # |a - b|^2 <= budget, with the products as the only large matrix.
        least = ((a * a).sum(axis=1)[:, None] - budget) / 2
        mask |= a @ b.T - (b * b).sum(axis=1) / 2 >= least
    return mask


def subspaces(unit: np.ndarray, min_cosine: float) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Rotated vectors, the blocks of their coordinates and the blocks' budgets.

    The rotation goes to the principal axes, which are dealt out over the blocks
    in turn. Two unit vectors with the cosine are at most 2 - 2 cosine apart in
    squared distance. The blocks' budgets add up to that in proportion to their
    share of the squared lengths, so in some block the distance is within budget.
    """
    energy, axes = np.linalg.eigh(unit.T @ unit)
    rotated = (unit @ axes[:, ::-1]).astype(np.float32)
    n = max(1, unit.shape[1] // BLOCK_DIMENSIONS)
    blocks = [np.arange(k, unit.shape[1], n) for k in range(n)]
    shares = np.array([np.maximum(energy[::-1][b], 0).sum() for b in blocks]) / max(np.maximum(energy, 0).sum(), 1e-30)
    return rotated, blocks, shares * (2 - 2 * min_cosine) + SLACK


def linked_rows(vectors: np.ndarray, copies: np.ndarray, part: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a unit, how many others it is linked with, and the index
    of one member of its group. `part` tells two compared parts apart; pairs
    within one part count only if all rows belong to it."""
    lengths = np.linalg.norm(vectors, axis=1)
    rotated, blocks, budgets = subspaces(vectors / lengths[:, None], min_cosine)
    order = np.argsort(rotated[:, 0], kind="stable")
    rotated, vectors, lengths, copies, part = (x[order] for x in (rotated, vectors, lengths, copies, part))
    single = part.min() == part.max()
    links, root = np.zeros(len(order), np.int64), np.arange(len(order))
    reach = np.sqrt(2 - 2 * min_cosine) + SLACK
    for start in range(0, len(order), QUERY_ROWS):
        queries = rotated[start:start + QUERY_ROWS]
        # Later rows only, as far as the first coordinate alone allows a link.
        end = np.searchsorted(rotated[:, 0], queries[-1, 0] + reach, side="right")
        i, j = np.nonzero(candidate_mask(queries, rotated[start:end], blocks, budgets))
        i, j = i + start, j + start
        kept = (i < j) & (single | (part[i] != part[j]))
        i, j = i[kept], j[kept]
        for at in range(0, len(i), VERIFY_PAIRS):
            a, b = i[at:at + VERIFY_PAIRS], j[at:at + VERIFY_PAIRS]
            near = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (lengths[a] * lengths[b]) >= min_cosine
            a, b = a[near], b[near]
            links += np.bincount(a, copies[b], len(order)).astype(np.int64) + np.bincount(b, copies[a], len(order)).astype(np.int64)
            root = join_groups(root, a, b)
    back = np.argsort(order)
    return links[back], order[root][back]


def _compare(min_cosine: float):
    def compare(unit: pa.Table) -> pa.Table:
        ids = unit["id"].to_numpy()
        flat = unit["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        links, root = linked_rows(flat.astype(np.float64).reshape(len(ids), -1), unit["copies"].to_numpy(), unit["part"].to_numpy(), min_cosine)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "root": ids[root][found]})

    return compare


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                           min_cosine: float = MIN_COSINE, part_rows: int = PART_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Two vectors are linked if their labels are equal, they have as many
    dimensions, and their cosine in double precision is at least `min_cosine`.
    n_links counts the other rows that a row is linked with, component_id is the
    smallest id reachable, and kept marks the row that has it. Rows whose id or
    label is null, and vectors that are null, empty, zero or hold null or
    non-finite numbers, are linked with nothing. Equal vectors are compared once,
    and count as many as they are; so do repeated rows.

    The search is exact. Where vectors spread evenly over many dimensions, no
    exact method can rule out most pairs beforehand, so the work grows with the
    square of a label's different vectors; no task holds more than two parts.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumn("usable", F.col("id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector")))
    distinct = stored(rows.where("usable").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                      .withColumn("size", F.size("vector")), "embedding_distinct")
    sizes = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    parts = distinct.join(sizes, ["label", "size"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    units = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "label", "size", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "id", "copies", "vector")
    found = stored(units.groupBy("label", "size", "first", "second").applyInArrow(_compare(min_cosine), "id long, links long, root long"),
                   "embedding_links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_vector = (distinct.join(links, "id", "left").join(groups, distinct["id"] == groups["node"], "left")
                 .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    linked = rows.where("usable").join(of_vector, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias("vec_id"), "n_links", "component_id",
                                            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's links and group of near copies within its label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
