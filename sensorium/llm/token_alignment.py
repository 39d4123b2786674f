"""Alignment of two tokenizers over the same bytes.

A run of tokens is a fragment: an open prefix up to the first byte offset where
tokens of both tokenizers end, the groups closed between such offsets, and an
open suffix after the last one. Joining two fragments closes the suffix of the
left with the prefix of the right. Joining is associative, so the byte ranges
of a very long document can be aligned in different tasks and joined as a tree.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.tables import stored, text_or_empty
from sensorium.session import ship_package
from sensorium.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Documents are cut into ranges of about this many bytes, each aligned on its own.
RANGE_BYTES = 1 << 16
# A range ends inside a word of up to this many bytes, but never inside a longer one.
EDGE_BYTES = 1 << 10
# Fragments of one document that one task joins in one pass.
JOINED_AT_ONCE = 32
# Token pairs whose counts are broadcast; rarer ones are joined.
COMMON_PAIRS = 1 << 18
CACHED_CELLS = 400_000
ROWS_AT_ONCE = 1000
# A single space between two other characters. No token of either tokenizer has a
# space after another character, so both cut a text here, whatever is around it.
CELL_EDGE = re.compile(r"(?<=[^\s▁]) (?=\S)")

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>")
RANGES = "doc_id long, row long, k long, text string, skip long, take long"
FRAGMENTS = ("doc_id long, row long, k long, open_a binary, open_b binary, closed boolean, groups string, n_a long, "
             "n_b long, n_groups long, pairs binary, times binary, rest_a binary, rest_b binary, same boolean")


class Fragment(NamedTuple):
    """Token ids are packed as int32. Without a common end (closed is false) all
    tokens are in the open prefix. The text of the groups, the counts and the
    pairs are those of the closed groups; pairs packs a << 32 | b of overlapping
    tokens as int64, times how often each occurs as int32. same is false once the
    tokens don't stand for the text's own bytes."""
    open_a: bytes = b""
    open_b: bytes = b""
    closed: bool = False
    groups: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    pairs: bytes = b""
    times: bytes = b""
    rest_a: bytes = b""
    rest_b: bytes = b""
    same: bool = True


class Aligner:
    """Both tokenizers, and how many bytes their ids stand for."""

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
        self.raw_a = _byte_tokens(self.a.get_vocab(with_added_tokens=False))
        self.raw_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                      for p in map(self.b.id_to_piece, range(self.b.get_piece_size()))]
        self.length_a, self.length_b = (np.array(list(map(len, raw)), np.int64) for raw in (self.raw_a, self.raw_b))
        self.written = [f"{i}{sign}" for i in range(max(len(self.raw_a), len(self.raw_b))) for sign in ",|;"]
        self.cells: dict[str, tuple[bytes, bytes] | None] = {}

    def tokens(self, cells: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """Packed ids of both tokenizers for a space and each cell; none where one of
        them doesn't give back those bytes."""
        encoded = self.a.encode_batch([" " + c for c in cells], add_special_tokens=False)
        for cell, a, b in zip(cells, encoded, self.b.encode(cells, num_threads=1)):
            raw, a = b" " + cell.encode(), a.ids
            same = b"".join([self.raw_a[i] for i in a]) == raw == b"".join([self.raw_b[i] for i in b])
            yield (array("i", a).tobytes(), array("i", b).tobytes()) if same else None

    def close(self, a: np.ndarray, b: np.ndarray) -> Fragment:
        """Tokens that begin and end together, as closed groups alone."""
        if not len(a):
            return Fragment(closed=True)
        ends_a, ends_b = self.length_a[a].cumsum(), self.length_b[b].cumsum()
        # Between two neighbouring ends of either side lies one overlap of two tokens.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        again = ends[1:] == ends[:-1]
        both, ends = ends[1:][again], ends[np.append(True, ~again)]
        pairs = a[ends_a.searchsorted(ends)].astype(np.int64) << 32 | b[ends_b.searchsorted(ends)]
        return Fragment(closed=True, groups=self._listed(a, b, ends_a.searchsorted(both), ends_b.searchsorted(both)),
                        n_a=len(a), n_b=len(b), n_groups=len(both), pairs=pairs.tobytes(),
                        times=np.ones(len(pairs), np.int32).tobytes())

    def _listed(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The groups as text. last_a and last_b are the places of each group's last
        tokens; every id is written with the sign that follows it."""
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        before_a = np.repeat(last_b + 1 - sizes_b, sizes_a)
        before_b = np.repeat(last_a + 1, sizes_b)
        written = np.empty(len(a) + len(b), np.int64)
        signs_a, signs_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        signs_a[last_a], signs_b[last_b] = 1, 2
        written[np.arange(len(a)) + before_a] = 3 * a.astype(np.int64) + signs_a
        written[np.arange(len(b)) + before_b] = 3 * b.astype(np.int64) + signs_b
        return "".join(map(self.written.__getitem__, written.tolist()))[:-1]

    def fragment(self, a: np.ndarray, b: np.ndarray, low: int = 0, high: float = float("inf")) -> Fragment:
        """Of tokens that begin together at byte 0, those that end after byte `low`
        and at byte `high` or before."""
        ends_a, ends_b = self.length_a[a].cumsum(), self.length_b[b].cumsum()
        in_a, in_b = (ends_a > low) & (ends_a <= high), (ends_b > low) & (ends_b <= high)
        a, b, ends_a, ends_b = a[in_a], b[in_b], ends_a[in_a], ends_b[in_b]
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        if not len(both):
            return Fragment(a.tobytes(), b.tobytes())
        i, j = (ends_a.searchsorted(both[[0, -1]]) + 1).tolist()
        k, n = (ends_b.searchsorted(both[[0, -1]]) + 1).tolist()
        return self.close(a[i:j], b[k:n])._replace(open_a=a[:i].tobytes(), open_b=b[:k].tobytes(),
                                                   rest_a=a[j:].tobytes(), rest_b=b[n:].tobytes())

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ones; Fragment() is neutral."""
        same = left.same and right.same
        if not left.closed:
            return right._replace(open_a=left.open_a + right.open_a, open_b=left.open_b + right.open_b, same=same)
        a, b = left.rest_a + right.open_a, left.rest_b + right.open_b
        if not right.closed:
            return left._replace(rest_a=a, rest_b=b, same=same)
        middle = self.close(np.frombuffer(a, np.int32), np.frombuffer(b, np.int32))
        return side_by_side([left, middle, right])._replace(open_a=left.open_a, open_b=left.open_b,
                                                            rest_a=right.rest_a, rest_b=right.rest_b)

    def ranges(self, texts: list[str], skip: Iterable[int], take: Iterable[int]) -> Iterator[Fragment]:
        """A fragment for a space and each text, without the tokens of its first cell
        that end at byte `skip` or before and those of its last cell that end after
        byte `take`; 0 stands for none of both."""
        split = [CELL_EDGE.split(text) for text in texts]
        new = set().union(*split).difference(self.cells)
        if len(self.cells) + len(new) > CACHED_CELLS:
            self.cells.clear()
            new = set().union(*split)
        new = list(new)
        self.cells.update(zip(new, self.tokens(new)))
        for cells, low, high in zip(split, skip, take):
            found = list(map(self.cells.__getitem__, cells))
            if None in found:
                yield Fragment(closed=True, same=False)
                continue
            a, b = (np.frombuffer(b"".join(ids), np.int32) for ids in zip(*found))
            if low or high:
                others = int(self.length_a[a].sum()) - len(cells[-1].encode()) - 1
                yield self.fragment(a, b, low, others + high if high else float("inf"))
            else:
                yield self.close(a, b)


def _byte_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every byte-level token, by id. Printable Latin-1 characters
    stand for their own byte, and those from 256 on for the others in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)}.difference(own)))}
    raw = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if not set(token).difference(shown):
            raw[i] = bytes(map(shown.__getitem__, token))
    return raw


def side_by_side(fragments: list[Fragment]) -> Fragment:
    """The closed groups of neighbouring fragments, whatever is open left out."""
    if not fragments:
        return Fragment()
    _, _, _, groups, n_a, n_b, n_groups, pairs, times, _, _, same = zip(*fragments)
    return Fragment(closed=True, groups=";".join(filter(None, groups)), n_a=sum(n_a), n_b=sum(n_b), n_groups=sum(n_groups),
                    pairs=b"".join(pairs), times=b"".join(times), same=all(same))


def _summed(fragment: Fragment) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with how often it occurs."""
    pairs, at = np.unique(np.frombuffer(fragment.pairs, np.int64), return_inverse=True)
    return pairs, np.bincount(at, np.frombuffer(fragment.times, np.int32), len(pairs)).astype(np.int32)


def _rows(columns: Iterable[Iterable], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _finished(doc_ids: list, fragments: Iterable[Fragment], aligner: Aligner) -> pa.RecordBatch:
    """Rows of whole documents. The start of a document is a common offset, so its
    open prefix is a group."""
    out = []
    for f in fragments:
        f = aligner.join(Fragment(closed=True), f)
        pairs, times = _summed(f)
        out.append((f.n_a, f.n_b, f.n_groups, int(times.sum()), f.groups, pairs, times) if f.same else (0, 0, 0, 0, "", [], []))
    schema = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                        ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])
    return _rows([doc_ids, *zip(*out)], schema)


_LOADED: dict[str, Aligner] = {}


def _loaded(folder: str) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    if folder not in _LOADED:
        _LOADED[folder] = Aligner(folder)
    return _LOADED[folder]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, ROWS_AT_ONCE) for at in range(0, batch.num_rows, ROWS_AT_ONCE))


def _align_whole(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts, none = batch.column("text").to_pylist(), [0] * batch.num_rows
            found = [f if t else Fragment() for t, f in zip(texts, _loaded(folder).ranges(texts, none, none))]
            yield _finished(batch.column("doc_id").to_pylist(), found, _loaded(folder))

    return run


def byte_ranges(text: str, range_bytes: int) -> Iterator[tuple[str, int, int]]:
    """(text, skip, take) of the ranges of a space and `text`: each range ends about
    `range_bytes` after the one before, in the middle of a word if that is short.
    Both neighbours then hold the word, and each takes the tokens that end in its
    own part."""
    cells = CELL_EDGE.split(text)
    ends = np.cumsum([len(c.encode()) + 1 for c in cells])
    first, start, skip = 0, 0, 0
    while first < len(cells):
        last = int(ends.searchsorted(start + range_bytes))
        if last >= len(cells) - 1:
            yield " ".join(cells[first:]), skip, 0
            return
        begin = int(ends[last - 1]) if last else 0
        inside = start + range_bytes - begin
        whole = inside == ends[last] - begin or ends[last] - begin > EDGE_BYTES or (last == first and inside <= skip)
        yield " ".join(cells[first:last + 1]), skip, 0 if whole else inside
        first, start, skip = (last + 1, int(ends[last]), 0) if whole else (last, start + range_bytes, inside)


def _cut(range_bytes: int):
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("k", pa.int64()), ("text", pa.string()),
                        ("skip", pa.int64()), ("take", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc in batch.to_pylist():
                for k, cut in enumerate(byte_ranges(doc["text"], range_bytes)):
                    yield _rows([[v] for v in (doc["doc_id"], doc["row"], k, *cut)], schema)

    return run


def _fragment_rows(keys: Iterable[tuple], fragments: Iterable[Fragment]) -> pa.RecordBatch:
    kinds = {int: pa.int64(), bytes: pa.binary(), bool: pa.bool_(), str: pa.string()}
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "row", "k")]
                       + [(c, kinds[type(v)]) for c, v in Fragment()._asdict().items()])
    out = []
    for key, f in zip(keys, fragments):
        pairs, times = _summed(f)
        out.append((*key, *f._replace(pairs=pairs.tobytes(), times=times.tobytes())))
    return _rows(zip(*out), schema)


def _align_ranges(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                doc_id, row, k, text, skip, take = ([v] for v in batch.slice(at, 1).to_pylist()[0].values())
                yield _fragment_rows(zip(doc_id, row, k), _loaded(folder).ranges(text, skip, take))

    return run


def _in_order(table: pa.Table) -> tuple[tuple, list[Fragment]]:
    rows = table.sort_by("k").select(["doc_id", "row", "k", *Fragment._fields]).to_pylist()
    first = rows[0]
    return (first["doc_id"], first["row"], first["k"] // JOINED_AT_ONCE), [Fragment(*list(r.values())[3:]) for r in rows]


def _join_neighbours(folder: str):
    def run(table: pa.Table) -> pa.Table:
        key, fragments = _in_order(table)
        return pa.Table.from_batches([_fragment_rows([key], [reduce(_loaded(folder).join, fragments)])])

    return run


def _finish(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (doc_id, _, _), fragments = _in_order(pa.Table.from_batches([batch.slice(at, 1)]))
                yield _finished([doc_id], fragments, _loaded(folder))

    return run


def _align_long(docs: DataFrame, folder: str, range_bytes: int) -> DataFrame:
    """Documents of any length: their ranges are aligned in tasks of their own, and
    the fragments joined as a tree, JOINED_AT_ONCE at a time."""
    ranges = stored(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_cut(range_bytes), RANGES),
                    "alignment_ranges")
    fragments = stored(ranges.repartition("row", "k").mapInArrow(_align_ranges(folder), FRAGMENTS), "alignment_fragments")
    while (fragments.agg(F.max("k")).first()[0] or 0) > 0:
        above = fragments.groupBy("row", F.floor(F.col("k") / JOINED_AT_ONCE))
        fragments = stored(above.applyInArrow(_join_neighbours(folder), FRAGMENTS), "alignment_fragments")
    return fragments.mapInArrow(_finish(folder), ALIGNED)


def align(docs: DataFrame, folder: str | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How two tokenizers cut the same texts, for every row of `docs` (doc_id, text).

    The byte-level tokenizer encodes a space and the text, the piece tokenizer the
    text, before which it puts a space itself. Byte offsets where tokens of both
    end cut them into groups: `groups` lists them as `a1,a2|b1;a3|b2,b3`. `pairs`
    holds a << 32 | b for all ids a and b whose tokens overlap somewhere, `times`
    how often. Null and empty texts, and those that a tokenizer doesn't give back
    byte by byte, have no tokens, zero counts and empty lists. Repeated rows and
    null ids stay; other columns are left out.

    `folder` holds both tokenizer files on every executor; by default TOKENIZER_DIR
    names it.
    """
    ship_package(docs.sparkSession)
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    long = F.octet_length("text") > range_bytes
    return docs.where(~long).mapInArrow(_align_whole(folder), ALIGNED).unionByName(
        _align_long(docs.where(long), folder, range_bytes))


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, n, best) from one row per document and pair: the number of documents
    that hold a pair, and whether no pair with the same first id is in more."""
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("n")), "pair_counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    return stored(counts.join(most, first == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")),
                  "pair_best")


def with_pair_scores(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """`aligned`, which must be a stored table with a unique `row`, with n_best (its
    overlaps whose pair is the most frequent of its first id) and count_sum (the
    documents holding each overlap's pair, added up).

    The most frequent pairs, at most `common_pairs`, are broadcast; all rarer ones
    are joined.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = pair_counts(links)
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("size")).agg(F.count("*").alias("pairs")).collect()
    least = min((s for s in range(65) if sum(r.pairs for r in sizes if r["size"] >= s) <= common_pairs))
    common = F.floor(F.log2("n")) >= least
    looked_up = links.join(F.broadcast(counts.where(common)), "pair", "left")
    rare = looked_up.where("n is null").select("row", "pair", "times").join(counts.where(~common), "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    scores = looked_up.where("n is not null").groupBy("row").agg(*sums).unionByName(rare.groupBy("row").agg(*sums))
    total = scores.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(total, "row", "left").fillna(0, ["n_best", "count_sum"])


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's groups and overlaps between two tokenizers, to carry token
    labels and scores from one to the other."""
    aligned = align(read_table(spark, tables_dir, "documents")).withColumn(
        "groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    scored = with_pair_scores(stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignment"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
