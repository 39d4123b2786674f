"""Byte-level BPE: texts to token ids and back, by a rank file."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.session import ship_package
from sensorium.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pattern that the rank files' texts are split with before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
# Pieces up to this many bytes are merged as matrix rows; a row takes time in
# proportion to the square of its length, so longer ones use a heap.
MATRIX_BYTES = 512
MATRIX_CELLS = 1 << 20
CACHED_PIECES = 400_000
CHARS_AT_ONCE = 1 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to rank, from a file of `base64 rank` lines. Without a path,
    the multilingual file in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Hash table from two adjacent token ids to the rank of their merger, looked
    up for whole arrays. Collisions go to the next slot."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        keys = np.array([k for k, _ in pairs], np.uint64)
        merged = np.array([r for _, r in pairs], np.int32)
        self.shift = np.uint64(64 - max(4, (4 * len(keys)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.mask = size - 1
        self.keys = np.full(size, ~np.uint64(0))
        self.ranks = np.full(size, NO_RANK, np.int32)
        slots, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.keys[slots] == ~np.uint64(0)
            _, first = np.unique(np.where(free, slots, -1 - np.arange(len(slots))), return_index=True)
            placed = first[free[first]]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], merged[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, merged, slots = keys[left], merged[left], (slots[left] + 1) & self.mask
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs (left, right); NO_RANK where they don't merge.
        Negative ids are padding and never merge."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NO_RANK)
        open_ = np.nonzero((found == NO_RANK) & (self.keys[slots] != ~np.uint64(0)))
        for _ in range(self.probes - 1):
            if not len(open_[0]):
                break
            slots[open_] = (slots[open_] + 1) & self.mask
            hit = self.keys[slots[open_]] == keys[open_]
            found[tuple(o[hit] for o in open_)] = self.ranks[slots[open_]][hit]
            going = ~hit & (self.keys[slots[open_]] != ~np.uint64(0))
            open_ = tuple(o[going] for o in open_)
        return np.where((left < 0) | (right < 0), NO_RANK, found)


class ByteBpe:
    """Encoder and decoder for one rank table. Ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.packed: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, packed as little-endian unsigned 32-bit integers."""
        out, start = [], 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars + len(texts[end]) <= CHARS_AT_ONCE):
                chars += len(texts[end])
                end += 1
            pieces = [self.split(t) for t in texts[start:end]]
            new = set().union(*pieces).difference(self.packed)
            if len(self.packed) + len(new) > CACHED_PIECES:
                self.packed.clear()
                new = set().union(*pieces)
            self._merge_pieces(list(new))
            out += [b"".join(map(self.packed.__getitem__, p)) for p in pieces]
            start = end
        return out

    def _merge_pieces(self, pieces: list[str]) -> None:
        """Merges pieces of similar length together, as rows of one matrix."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece, raw in zip(pieces, map(str.encode, pieces)):
            if (rank := self.ranks.get(raw)) is not None:
                self.packed[piece] = rank.to_bytes(4, "little")
            elif len(raw) > MATRIX_BYTES:
                self.packed[piece] = self._merge_long(raw)
            else:
                width = len(raw) + 3 & ~3 if len(raw) <= 32 else 1 << (len(raw) - 1).bit_length()
                by_width.setdefault(width, []).append((piece, raw))
        for width, rows in by_width.items():
            step = max(1, MATRIX_CELLS // width)
            for at in range(0, len(rows), step):
                names, raws = zip(*rows[at:at + step])
                self.packed.update(zip(names, self._merge_rows(raws, width)))

    def _merge_rows(self, rows: list[bytes], width: int) -> list[bytes]:
        """Every round, each row merges its leftmost pair of lowest rank and closes
        the gap; rows without a pair to merge leave the matrix."""
        raw = np.frombuffer(b"".join([r.ljust(width, b"\0") for r in rows]), np.uint8).reshape(-1, width)
        lengths = np.array([len(r) for r in rows])
        columns = np.arange(width)
        ids = np.where(columns < lengths[:, None], self.byte_ids[raw], -1)
        costs = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        row_of, done = np.arange(len(rows)), np.full((len(rows), width), -1, "<i4")
        while len(ids):
            at = costs.argmin(axis=1)
            every = np.arange(len(ids))
            best = costs[every, at]
            ended = best == NO_RANK
            if ended.any():
                done[row_of[ended], :ids.shape[1]] = ids[ended]
                going = ~ended
                ids, costs, at, best, row_of = ids[going], costs[going], at[going], best[going], row_of[going]
                every = every[:len(ids)]
                if not len(ids):
                    break
            ids[every, at] = best
            ids = np.where(columns[:-1] > at[:, None], ids[:, 1:], ids[:, :-1])
            costs = np.where(columns[:-2] > at[:, None], costs[:, 1:], costs[:, :-1])
            columns = columns[:-1]
            if not costs.shape[1]:
                costs = np.full((len(ids), 1), NO_RANK, np.int32)
                continue
            right = np.minimum(at, costs.shape[1] - 1)
            costs[every, right] = self.pairs.lookup(ids[every, right], ids[every, right + 1])
            left = np.maximum(at - 1, 0)
            costs[every, left] = self.pairs.lookup(ids[every, left], ids[every, left + 1])
        packed, starts = done.tobytes(), range(0, 4 * width * len(rows), 4 * width)
        return [packed[a:a + n] for a, n in zip(starts, (4 * (done >= 0).sum(axis=1)).tolist())]

    def _merge_long(self, raw: bytes) -> bytes:
        """The same merges for one long piece, in the order a heap gives."""
        ends = list(range(1, len(raw) + 1))
        before = list(range(-1, len(raw) - 1))
        alive = [True] * len(raw)
        heap = []

        def offer(at: int) -> None:
            if at >= 0 and ends[at] < len(raw):
                end = ends[ends[at]]
                if end - at <= longest and (rank := self.ranks.get(raw[at:end])) is not None:
                    heapq.heappush(heap, (rank, at, end))

        longest = max(map(len, self.ranks))
        for at in range(len(raw)):
            offer(at)
        while heap:
            _, at, end = heapq.heappop(heap)
            if not alive[at] or ends[at] == len(raw) or ends[ends[at]] != end:
                continue
            alive[ends[at]] = False
            ends[at] = end
            if end < len(raw):
                before[end] = at
            offer(at)
            offer(before[at])
        ids, at = [], 0
        while at < len(raw):
            ids.append(self.ranks[raw[at:ends[at]]])
            at = ends[at]
        return np.array(ids, "<u4").tobytes()


def tokens_by_id(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


def decode(packed: bytes, token_of: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(token_of.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_LOADED: dict[str, ByteBpe] = {}


def _loaded(key: str, ranks) -> ByteBpe:
    """One encoder for all tasks of a Python worker."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(ranks.value)
    return _LOADED[key]


class Tokenizer:
    """Column expressions over one rank table, which is broadcast: its size is
    that of the vocabulary, whatever the corpus."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int] | None = None):
        ship_package(spark)
        ranks = ranks or read_ranks()
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def encode(self, text: Column) -> Column:
        """Token ids as binary: little-endian unsigned 32-bit integers, the layout
        of token files for training. Null and empty texts give no ids."""
        key, ranks = self._key, self._ranks

        @F.arrow_udf("binary")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = _loaded(key, ranks)
            for batch in texts:
                yield pa.array(bpe.encode_batch([t or "" for t in batch.to_pylist()]), pa.binary())

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for; null for null."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decode_ids(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_of = tokens_by_id(ranks.value)
            for batch in packed:
                yield pa.array([None if p is None else decode(p, token_of) for p in batch.to_pylist()], pa.binary())

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of the packed ids and the bytes decoded from them again, in one
        Python process instead of the two that separate columns would take."""
        key, ranks = self._key, self._ranks

        @F.arrow_udf("struct<ids:binary,decoded:binary>")
        def there_and_back(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe, token_of = _loaded(key, ranks), tokens_by_id(ranks.value)
            for batch in texts:
                ids = bpe.encode_batch([t or "" for t in batch.to_pylist()])
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array([decode(i, token_of) for i in ids], pa.binary())],
                                                 names=["ids", "decoded"])

        return there_and_back(text)


def tokenize(docs: DataFrame, text: str = "text", ranks: dict[bytes, int] | None = None) -> DataFrame:
    """`docs` with token_ids (packed binary) and n_tokens. A null text has no
    tokens; repeated rows and further columns stay as they are, but columns
    named like the new ones are replaced."""
    encode = Tokenizer(docs.sparkSession, ranks).encode
    return (docs.withColumn("token_ids", encode(F.col(text)))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded, and decoded again from its ids: counts and digests
    that show whether two tokenised corpora agree."""
    docs = read_table(spark, tables_dir, "documents")
    trip = docs.select("doc_id", Tokenizer(spark).round_trip(F.col("text")).alias("trip"))
    return trip.select("doc_id", (F.octet_length("trip.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("trip.ids", 256).alias("ids_sha256"), F.sha2("trip.decoded", 256).alias("decoded_sha256"))
