"""Removal of passages that occur more than once, by prefix-free parsing.

A rolling hash over short windows sets triggers, which cut every text into
phrases by its content alone. Two passages of equal bytes therefore hold the same
phrases, and the order of all text suffixes follows from two smaller ones: that of
the suffixes of the parse (phrases by what comes after them) and that of the
suffixes of the dictionary (places inside distinct phrases). Only the first
PASSAGE_BYTES of a suffix matter here, so suffixes are ordered by digests of
those, which puts equal ones next to each other.

1. Phrases: one that occurs once rules out all passages around it.
2. Parse: phrases that are followed by the same text, wherever they stand, are
   settled together. One of them stands for all from here on.
3. Dictionary: only where one phrase occurs in different surroundings are its
   single places compared.

Each step sorts keys in ranges over the cluster. Texts stay where they are: tasks
send the keys of a chunk of documents and get back a few bits for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.tables import stored, text_or_empty
from sensorium.session import ship_package, work_dir
from sensorium.sources.tables import read_table

PASSAGE_BYTES = 200
WINDOW_BYTES = 12
PHRASE_BYTES = 32  # on average
# Documents are gathered to chunks of about this size; longer ones are cut to pieces.
CHUNK_BYTES = 1 << 20
# Text whose chunks one task reads, and whose keys one range holds on average.
TASK_BYTES = 1 << 24
RANGE_BYTES = 1 << 26
MIN_RANGES = 64

CHUNKS = "chunk long, cut boolean, row long, piece long, doc_ids array<long>, sizes array<long>, text binary"
REQUESTS = "chunk long, step string, part int, keys binary, tags binary"
ANSWERS = "chunk long, step string, part int, again binary, other binary"
KEPT = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
PIECES = "row long, piece long, doc_id long, removed array<struct<start:long,end:long>>, text binary"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the high bits of a digest over all of it and back."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return steps.cumprod(dtype=np.uint64)


class Digests:
    """Digests of any stretch of a text from running sums of its bytes' random
    values, each times a power of `base`."""

    def __init__(self, text: np.ndarray, seed: int):
        base = 0x9E3779B97F4A7C15 + 8 * seed
        size = max(CHUNK_BYTES, 1 << len(text).bit_length()) + PASSAGE_BYTES
        values = np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[text] * _powers(base, size)[:len(text)], out=self.sums[1:])
        self.shift = _powers(pow(base, -1, 1 << 64), size)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.shift[start])

    def windows(self, width: int) -> np.ndarray:
        """Digests of the `width` bytes from every place on."""
        sums = self.sums[width:] - self.sums[:max(0, len(self.sums) - width)]
        return mixed(sums * self.shift[:len(sums)])


class Asked:
    """Keys sorted without repeats, as they are sent; `back` leads from every key
    given to its place among them, `first` from each place to its first key."""

    def __init__(self, keys: np.ndarray, tags: np.ndarray):
        order = np.lexsort((tags, keys))
        keys, tags = keys[order], tags[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (tags[1:] != tags[:-1]))[:len(keys)]
        self.keys, self.tags, self.first = keys[new], tags[new], order[new]
        self.back = np.empty(len(order), np.int64)
        self.back[order] = new.cumsum() - 1
        self.several = np.bincount(self.back, minlength=len(self.keys)) > 1

    def again(self, answer: tuple) -> np.ndarray:
        """For every key given, whether it occurs elsewhere, in this chunk or not."""
        return (answer[0] | self.several)[self.back]


class Parse:
    """The phrases of a chunk of texts, and what is known of its passages."""

    def __init__(self, text: bytes, sizes: list[int]):
        self.text = np.frombuffer(text, np.uint8)
        edges = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        self.edges = edges
        self.one, self.two = Digests(self.text, 1), Digests(self.text, 2)
        hits = np.nonzero(self.one.windows(WINDOW_BYTES) % np.uint64(PHRASE_BYTES) == 0)[0]
        text_end = edges[edges.searchsorted(hits, "right")] if len(hits) else hits
        hits = hits[hits + WINDOW_BYTES <= text_end]
        starts = edges[:-1][np.diff(edges) > 0]
        self.start = np.union1d(hits, starts)
        self.next = np.append(self.start[1:], len(self.text))[:len(self.start)]
        self.text_end = edges[edges.searchsorted(self.start, "right")] if len(self.start) else self.start
        self.end = np.minimum(self.next + WINDOW_BYTES, self.text_end)
        # Only phrases between two triggers are the same wherever their text stands.
        self.true = np.isin(self.start, hits) & (self.next < self.text_end)

    def phrases(self) -> Asked:
        keys = self.one(self.start, self.end)[self.true]
        return Asked(keys, np.zeros(len(keys), np.uint64))

    def set_phrases(self, answer: tuple) -> None:
        """Leaves the places whose passage holds no phrase that occurs once."""
        again = self.phrases().again(answer)
        once = np.nonzero(self.true)[0][~again]
        places = np.arange(len(self.text))
        self.phrase = np.repeat(np.arange(len(self.start)), self.next - self.start)
        ahead = once[np.minimum(self.start[once].searchsorted(places), len(once) - 1)] if len(once) else places[:0]
        self.open = places + PASSAGE_BYTES <= self.text_end[self.phrase]
        if len(once):
            self.open &= (self.start[ahead] < places) | (self.end[ahead] > places + PASSAGE_BYTES)
        self.units = np.unique(self.phrase[self.open])
        # Text from a phrase's start that holds the passages of all places in it.
        last = self.end.searchsorted(self.next[self.units] - 1 + PASSAGE_BYTES)
        far = np.append(self.end, len(self.text))[last]
        self.unit_end = np.minimum(far, self.text_end[self.units])

    def parse_suffixes(self) -> Asked:
        start, end = self.start[self.units], self.unit_end
        return Asked(self.one(start, end), self.two(start, end))

    def surroundings(self) -> tuple[Asked, Asked]:
        """For the phrase after each unit, the units before it in this chunk: one
        digest if they are all the same, a sum of digests otherwise."""
        after = np.minimum(self.units + 1, len(self.start) - 1)
        each = Asked(self.one(self.start[after], self.end[after]), self.one(self.start[self.units], self.unit_end))
        of_phrase = Asked(each.keys, np.zeros(len(each.keys), np.uint64))
        if len(each.keys):
            of_phrase.tags = np.add.reduceat(each.tags, np.nonzero(np.append(True, each.keys[1:] != each.keys[:-1]))[0])
        return each, of_phrase

    def set_suffixes(self, units: tuple, surroundings: tuple) -> None:
        """Settles units that occur again, and passages whose phrases have the same
        surroundings everywhere. `places` are the ones left to compare."""
        asked = self.parse_suffixes()
        again = asked.again(units)
        stands_for_all = np.zeros(len(again), bool)
        stands_for_all[asked.first[units[1]]] = True
        each, of_phrase = self.surroundings()
        differ = (surroundings[1] | of_phrase.several)[of_phrase.back][each.back] if len(each.keys) else again
        place = np.nonzero(self.open)[0]
        unit = self.units.searchsorted(self.phrase[place])
        after = np.minimum(self.units[unit] + 1, len(self.start) - 1)
        told_apart = self.true[after] & (after > self.units[unit]) & (self.end[after] <= place + PASSAGE_BYTES)
        self.repeated = np.zeros(len(self.text), bool)
        self.repeated[place[again[unit]]] = True
        self.places = place[(~told_apart | differ[unit]) & (~again | stands_for_all)[unit]]

    def dictionary_suffixes(self) -> Asked:
        ends = self.places + PASSAGE_BYTES
        return Asked(self.one(self.places, ends), self.two(self.places, ends))

    def set_places(self, answer: tuple) -> None:
        self.repeated[self.places[self.dictionary_suffixes().again(answer)]] = True

    def removed(self) -> np.ndarray:
        """Bytes that a repeated passage covers."""
        at = np.nonzero(self.repeated)[0]
        steps = np.bincount(at, minlength=len(self.text) + 1) - np.bincount(at + PASSAGE_BYTES, minlength=len(self.text) + 1)
        return steps.cumsum()[:-1] > 0


def _answered(asked: Asked, answers: list[dict], step: str, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Both bits of each key of `asked`, from the ranges that they were sent to."""
    sizes = np.bincount(_range_of(asked.keys, ranges), minlength=ranges)
    ends = sizes.cumsum()
    bits = np.zeros((2, len(asked.keys)), bool)
    for a in answers:
        if a["step"] == step:
            end, size = ends[a["part"]], sizes[a["part"]]
            for row, name in enumerate(("again", "other")):
                bits[row, end - size:end] = np.unpackbits(np.frombuffer(a[name], np.uint8), count=size)
    return bits[0], bits[1]


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return (keys >> np.uint64(65 - ranges.bit_length())).astype(np.int64)


def _requests(chunk: int, step: str, asked: Asked, ranges: int) -> Iterator[tuple]:
    part = _range_of(asked.keys, ranges)
    edges = [0, *(np.nonzero(np.diff(part))[0] + 1).tolist(), len(part)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield chunk, step, int(part[a]), asked.keys[a:b].tobytes(), asked.tags[a:b].tobytes() if step != "phrases" else b""


def _after(row: dict, steps: int, ranges: int) -> tuple[Parse, dict[str, Asked]]:
    """The parse of a chunk after so many answered steps, and what to ask next."""
    parse = Parse(pa.decompress(row["text"], sum(row["sizes"]), "zstd", asbytes=True) if row["text"] else b"", row["sizes"])
    told = row["answers"] or []
    next_step = {"phrases": parse.phrases()}
    if steps > 0:
        parse.set_phrases(_answered(next_step["phrases"], told, "phrases", ranges))
        next_step = {"parse": parse.parse_suffixes(), "surroundings": parse.surroundings()[1]}
    if steps > 1:
        parse.set_suffixes(*(_answered(asked, told, step, ranges) for step, asked in next_step.items()))
        next_step = {"dictionary": parse.dictionary_suffixes()}
    if steps > 2:
        parse.set_places(_answered(next_step["dictionary"], told, "dictionary", ranges))
        next_step = {}
    return parse, next_step


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _ask(steps: int, ranges: int):
    schema = pa.schema([("chunk", pa.int64()), ("step", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("tags", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for step, asked in _after(row, steps, ranges)[1].items():
                if len(asked.keys):
                    out = zip(*_requests(row["chunk"], step, asked, ranges))
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)

    return run


def _compare(table: pa.Table) -> pa.Table:
    """Sorts the keys that all chunks sent to one range. `again`: another chunk sent
    the same key and tag. `other`: this chunk was the first to send them; for
    surroundings, that chunks sent different tags with the key."""
    table = table.sort_by("chunk")
    around = table["step"][0].as_py() == "surroundings"
    sent = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    keys, tags = np.concatenate(sent), np.frombuffer(b"".join(table["tags"].to_pylist()), np.uint64)
    tags = tags if len(tags) else np.zeros(len(keys), np.uint64)
    order = np.lexsort((tags, keys))
    keys, tags = keys[order], tags[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | ((tags[1:] != tags[:-1]) & (not around)))
    group = new.cumsum() - 1
    first = np.nonzero(new)[0]
    last = np.append(first[1:], len(keys)) - 1
    again, other = np.empty(len(keys), bool), np.empty(len(keys), bool)
    again[order] = (last > first)[group]
    other[order] = (tags[first] != tags[last])[group] if around else new
    cuts = np.cumsum([len(k) for k in sent])[:-1]
    packed = [pa.array([np.packbits(x).tobytes() for x in np.split(bits, cuts)], pa.binary()) for bits in (again, other)]
    return pa.table([table["chunk"], table["step"], table["part"], *packed], names=["chunk", "step", "part", "again", "other"])


def _spans(mask: np.ndarray, offset: int = 0) -> list[dict]:
    """Runs of set elements."""
    edges = np.nonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))[0] + offset
    return [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]


def _kept(doc_id: int | None, text: np.ndarray, mask: np.ndarray) -> dict:
    return {"doc_id": doc_id, "n_bytes": len(text), "removed": _spans(mask), "kept": text[~mask].tobytes()}


_KEPT_ROWS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", _SPANS), ("kept", pa.binary())])


def _keep_rest(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            parse, _ = _after(row, 3, ranges)
            removed = parse.removed()
            yield pa.RecordBatch.from_pylist([
                _kept(i, parse.text[a:b], removed[a:b]) for i, a, b in zip(row["doc_ids"], parse.edges, parse.edges[1:])], _KEPT_ROWS)

    return run


def _mark_pieces(ranges: int, chunk_bytes: int):
    schema = pa.schema([("row", pa.int64()), ("piece", pa.int64()), ("doc_id", pa.int64()), ("removed", _SPANS), ("text", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            parse, _ = _after(row, 3, ranges)
            yield pa.RecordBatch.from_pylist([{"row": row["row"], "piece": row["piece"], "doc_id": row["doc_ids"][0],
                                               "removed": _spans(parse.removed(), row["piece"] * chunk_bytes),
                                               "text": parse.text[:chunk_bytes].tobytes()}], schema)

    return run


def _put_together(table: pa.Table) -> pa.Table:
    pieces = table.sort_by("piece").to_pylist()
    text = np.frombuffer(b"".join(p["text"] for p in pieces), np.uint8)
    mask = np.zeros(len(text), bool)
    for span in (s for p in pieces for s in p["removed"]):
        mask[span["start"]:span["end"]] = True
    return pa.Table.from_pylist([_kept(pieces[0]["doc_id"], text, mask)], _KEPT_ROWS)


def _gather(chunk_bytes: int):
    """Documents gathered to chunks. The pieces of a longer one overlap, so that each
    passage is whole in the piece that it starts in."""
    schema = pa.schema([("chunk", pa.int64()), ("cut", pa.bool_()), ("row", pa.int64()), ("piece", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("text", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32

        def packed(texts: list[bytes], ids: list, cut: bool = False, row: int = 0, piece: int = 0) -> pa.RecordBatch:
            nonlocal chunk
            chunk += 1
            text = b"".join(texts)
            return pa.RecordBatch.from_pylist([{
                "chunk": chunk, "cut": cut, "row": row, "piece": piece, "doc_ids": ids, "sizes": list(map(len, texts)),
                "text": pa.compress(text, "zstd", asbytes=True) if text else b""}], schema)

        texts, ids, size = [], [], 0
        for batch in batches:
            for doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text"))):
                raw = text.encode()
                if len(raw) > chunk_bytes:
                    for piece, at in enumerate(range(0, len(raw), chunk_bytes)):
                        yield packed([raw[at:at + chunk_bytes + PASSAGE_BYTES - 1]], [doc_id], True, row, piece)
                    continue
                texts.append(raw)
                ids.append(doc_id)
                size += len(raw)
                if size >= chunk_bytes:
                    yield packed(texts, ids)
                    texts, ids, size = [], [], 0
        if ids:
            yield packed(texts, ids)

    return run


def _bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """`df` written in buckets by `key`, so that joins on it leave the rows where they
    are. The catalog entry that Spark needs for this is dropped at once."""
    spark = df.sparkSession
    path = work_dir(spark, "passage_chunks")
    name = "passage_chunks_" + path.rsplit("/", 1)[-1]
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).format("parquet").saveAsTable(name)
    table = spark.read.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def remove_repeats(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """`docs` (doc_id, text) without the passages that occur more than once: every
    byte that lies in a string of PASSAGE_BYTES bytes that also starts elsewhere, in
    the same text or another, overlaps included. All copies go, judged on the texts
    as given.

    Returns one row per row: doc_id, n_bytes of its UTF-8 text, the removed spans
    (byte offsets, end exclusive) and the kept bytes, which may begin or end inside a
    character. Null texts count as empty; texts shorter than a passage stay whole.
    Repeated rows are repeats of each other. Other columns are left out. `docs` must
    give the same rows in the same order when it is read again, as a table does.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(MIN_RANGES, 1 << (total // RANGE_BYTES).bit_length())
    buckets = max(docs.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES)
    chunks = _bucketed(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_gather(chunk_bytes), CHUNKS),
                       "chunk", buckets)
    answers = docs.sparkSession.createDataFrame([], ANSWERS)
    for steps in range(3):
        asked = _with_answers(chunks, answers).mapInArrow(_ask(steps, ranges), REQUESTS)
        answers = answers.unionByName(stored(asked.groupBy("step", "part").applyInArrow(_compare, ANSWERS), "passage_answers"))
    told = _with_answers(chunks, answers)
    pieces = told.where("cut").mapInArrow(_mark_pieces(ranges, chunk_bytes), PIECES)
    return told.where(~F.col("cut")).mapInArrow(_keep_rest(ranges), KEPT).unionByName(
        pieces.groupBy("row").applyInArrow(_put_together, KEPT))


def _with_answers(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    of_chunk = answers.groupBy("chunk").agg(F.collect_list(F.struct("step", "part", "again", "other")).alias("answers"))
    return chunks.join(of_chunk, "chunk", "left")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated text, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
