"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.components import connected_components, join_groups
from sensorium.llm.tables import stored
from sensorium.session import ship_package
from sensorium.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BITS = 64
# Fingerprints that a bucket should hold on average; above it, keys get longer.
BUCKET_TARGET = 1024
# A bucket with more fingerprints than this is cut into parts, compared pairwise.
BUCKET_LIMIT = 8192
# Rows of neighbouring buckets compared together, and queries handled at once.
BLOCK_ROWS = 1024
QUERY_ROWS = 256
HASHES_AT_ONCE = 1 << 16
LINKS = "a long, b long"


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included. Only A-Z
    is lower-cased; words are separated by ASCII white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        starts = [0, *accumulate(len(w) + 1 for w in words)]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, starts[shingle_words:])]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = np.array(hashes[at:at + HASHES_AT_ONCE], np.uint64)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a long with the same 64 bits; null text counts as empty."""

    @F.arrow_udf("long")
    def of_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = np.array([fingerprint(t or "", shingle_words) for t in batch.to_pylist()], np.uint64)
            yield pa.array(found.view(np.int64))

    return of_texts(text)


def key_masks(n: int, max_distance: int = MAX_DISTANCE, bucket_target: int = BUCKET_TARGET) -> list[int]:
    """Bit masks, one per lookup table, such that two fingerprints within
    `max_distance` agree on all bits of at least one mask.

    The bits are cut into `blocks` runs; at most `max_distance` of them can
    differ, so some choice of the others agrees. More blocks give longer keys
    and more tables: the smallest number is taken whose buckets hold
    `bucket_target` of `n` fingerprints on average. Every choice finds the same
    pairs.
    """
    blocks = max_distance + 1
    while n / 2 ** (BITS * (blocks - max_distance) // blocks) > bucket_target and blocks < 2 * max_distance + 2:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    runs = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(runs, blocks - max_distance)]


def bit_planes(bits: np.ndarray) -> np.ndarray:
    """Rows of 0/1 bits stored vertically: plane k holds bit k of all rows, 64
    rows to a machine word."""
    padded = np.zeros((bits.shape[1], -(-len(bits) // 64) * 64), np.uint8)
    padded[:, :len(bits)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


class _Counters:
    """Bit-sliced counts of differing bits: one word per power of two, plus a
    word of lanes that have run over."""

    def __init__(self, shape: tuple, max_distance: int):
        self.limit = max_distance
        self.digits = [np.zeros(shape, np.uint64) for _ in range(max(2, max_distance.bit_length()))]
        self.over = np.zeros(shape, np.uint64)

    def add(self, x: np.ndarray, y: np.ndarray, z: np.ndarray) -> None:
        """Adds three planes at once: a carry-save adder turns them into a word
        of ones and a word of twos, which then ripple through the digits."""
        half = x ^ y
        ones, twos = half ^ z, (x & y) | (half & z)
        lowest, second, *higher = self.digits
        carry = lowest & ones
        half = second ^ carry
        self.digits = [lowest ^ ones, half ^ twos]
        carry = (second & carry) | (half & twos)
        for digit in higher:
            self.digits.append(digit ^ carry)
            carry = digit & carry
        self.over |= carry

    def within(self) -> np.ndarray:
        """Lanes whose count is still at most the limit."""
        above, equal = np.zeros_like(self.over), ~np.zeros_like(self.over)
        for k in reversed(range(len(self.digits))):
            if self.limit >> k & 1:
                equal = equal & self.digits[k]
            else:
                above = above | (equal & self.digits[k])
                equal = equal & ~self.digits[k]
        return ~(above | self.over)

    def keep(self, rows: np.ndarray) -> None:
        self.digits = [d[rows] for d in self.digits]
        self.over = self.over[rows]


def near_pairs(values: np.ndarray, max_distance: int = MAX_DISTANCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of fingerprints within `max_distance` bits, a
    block of queries at a time.

    Each query is compared with 64 fingerprints per word operation. After the
    first 24 planes, and again after every few more, only words in which some
    lane is still within the distance go on.
    """
    bits = np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = bit_planes(np.concatenate([bits, np.zeros((len(bits), 2), np.uint8)], axis=1))
    flips = np.zeros((len(bits), BITS + 2), np.uint64)
    flips[:, :BITS] = np.where(bits, ~np.uint64(0), np.uint64(0))
    for start in range(0, len(values), QUERY_ROWS):
        own = flips[start:start + QUERY_ROWS]
        first_word = start // 64
        below = planes[:, first_word:]
        counts = _Counters((len(own), below.shape[1]), max_distance)
        for k in range(0, 24, 3):
            counts.add(*(own[:, b, None] ^ below[b] for b in (k, k + 1, k + 2)))
        alive = counts.within()
        query, word = np.nonzero(alive)
        counts.keep((query, word))
        for k in range(24, BITS + 2, 3):
            counts.add(*(own[query, b] ^ below[b, word] for b in (k, k + 1, k + 2)))
            if k % 12 == 0:
                going = np.nonzero(counts.within())[0]
                query, word = query[going], word[going]
                counts.keep(going)
        near = np.unpackbits(counts.within().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(near)
        i, j = query[at] + start, (word[at] + first_word) * 64 + lane
        right = (i < j) & (j < len(values))
        yield i[right], j[right]


def local_roots(values: np.ndarray, max_distance: int = MAX_DISTANCE) -> np.ndarray:
    """For each fingerprint, the index of one fixed member of its group, where
    groups are joined by pairs within the distance. A dense group of copies
    costs memory for one block of queries only."""
    root = np.arange(len(values))
    for i, j in near_pairs(values, max_distance):
        root = join_groups(root, i, j)
    return root


def _compare_buckets(max_distance: int):
    def links(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        root = local_roots(values.view(np.uint64), max_distance)
        moved = np.nonzero(root != np.arange(len(root)))[0]
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive ordered by bucket. Whole buckets are gathered to blocks;
        comparing rows of different buckets can only find true links."""
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, batch.column(n).to_numpy(zero_copy_only=False)])
                    for h, n in zip(held, ("id", "fp", "bucket"))]
            while len(held[0]) > BLOCK_ROWS:
                change = np.nonzero(held[2][BLOCK_ROWS:] != held[2][BLOCK_ROWS - 1:-1])[0]
                if not len(change):
                    break
                cut = BLOCK_ROWS + change[0]
                yield links(held[0][:cut], held[1][:cut])
                held = [h[cut:] for h in held]
        if len(held[0]):
            yield links(held[0], held[1])

    return run


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                      bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) between ids of `prints` (id long, fp long, one row per
    fingerprint) that join all fingerprints within `max_distance` bits into the
    same groups as all such pairs would; at most one link per row and bucket.

    A bucket holds the fingerprints that agree on one key. Buckets with more
    than `bucket_limit` rows are cut into parts by a hash, and every two parts
    are compared on their own, so no task gets an unbounded bucket.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in key_masks(prints.count(), max_distance)]
    keyed = prints.select("id", "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
                          .alias("t", "key"))
    large = stored(keyed.groupBy("t", "key").agg(F.count("*").alias("n")).where(F.col("n") > bucket_limit)
                   .select("t", "key", F.ceil(F.col("n") / bucket_limit).alias("parts")), "simhash_large_buckets")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("fp", "t"), parts)
    buckets = (keyed.join(large, ["t", "key"], "left")
               .withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
               .select("id", "fp", F.xxhash64("t", "key", F.least("part", "other"), F.greatest("part", "other"))
                       .alias("bucket")))
    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_compare_buckets(max_distance), LINKS))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id) for every row of `docs`: its fingerprint and
    the smallest id reachable over fingerprints at most `max_distance` bits
    apart. Texts that are null, empty or hold no words have fingerprint zero
    and are linked like any other. Equal fingerprints are compared once, however
    many rows share them; repeated rows stay in the result. A null id stays
    null and forms a component only with other rows. Other columns of `docs`
    are not used.
    """
    ship_package(docs.sparkSession)
    prints = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                fingerprint_column(F.col(text), shingle_words).alias("fp")), "simhash_prints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("id"))
    distinct = stored(distinct, "simhash_distinct")
    groups = connected_components(fingerprint_links(distinct.where("id is not null"), max_distance))
    of_print = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(of_print, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near copies."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one document of each group of near copies: the one with the
    smallest id. Rows that share an id are one document, which is dropped only
    if all of them are copies of others; rows without an id are kept."""
    found = near_duplicates(docs, doc_id, text)
    copies = found.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.max("component_id").alias("last"))
    dropped = stored(copies.where("first < doc_id and last < doc_id").select(F.col("doc_id").alias(doc_id)),
                     "simhash_dropped")
    return docs.join(dropped, doc_id, "left_anti")
