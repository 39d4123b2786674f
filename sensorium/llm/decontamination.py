"""Benchmark passages in training documents: exact windows of words, found by a
prefix-filtered join."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.tables import stored
from sensorium.session import ship_package
from sensorium.sources.tables import read_table

WINDOW_WORDS = 10
# Benchmark words handled, and sent to the executors, at once.
BLOCK_WORDS = 2_000_000
FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                   ("items", pa.list_(pa.string()))])
# ASCII letters lower-cased, digits and all non-ASCII bytes kept, the rest blank.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


def item_windows(words: list[bytes], size: int = WINDOW_WORDS) -> list[list[bytes]]:
    """Every run of `size` words; an item of fewer words is one window."""
    return [words[i:i + size] for i in range(max(1, len(words) - size + 1))] if words else []


class WindowIndex:
    """Windows by their necessary prefix.

    All words of a window must occur, so with words ordered from rare to common
    the first alone is a necessary prefix: only documents and positions with
    that word are looked at. Its place in the window gives the window's start,
    which must lie within the document, and the words there are compared.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], frequency: dict[bytes, int], size: int = WINDOW_WORDS):
        self.prefixes: dict[bytes, dict[tuple[int, int], dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(dict))
        for item, words in items:
            for window in item_windows(words, size):
                rarest = min(window, key=lambda w: (frequency.get(w, 0), w))
                place = window.index(rarest), len(window)
                self.prefixes[rarest][place].setdefault(b" ".join(window), set()).add(item)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged (start, end) runs of hit words, and the items found."""
        hits, items = [], set()
        if self.prefixes.keys().isdisjoint(words):
            return hits, items
        for at, word in enumerate(words):
            for (offset, length), windows in (self.prefixes[word].items() if word in self.prefixes else ()):
                start = at - offset
                if start >= 0 and start + length <= len(words):
                    if found := windows.get(b" ".join(words[start:start + length])):
                        hits.append((start, start + length))
                        items |= found
        return merged(hits), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _document_frequency(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each word of the vocabulary, over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for own in batch.column(0).to_pylist():
                seen.update(shared.value.intersection(words_of(own)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                         names=["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def _blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with words, dealt into blocks of about `block_words` words."""
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // (4 * block_words)))
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()
        yield [(r.item, words) for r in rows if (words := words_of(r.text))]


def find_benchmark_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                         item_text: str = "text", size: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """`docs` with a column `found`: its number of words, the runs of words that
    lie in an occurrence of a window of some item (word positions, end
    exclusive), and those items' ids, sorted.

    The benchmark is handled in blocks of bounded size, each of which is sent
    to all executors; documents are never shuffled. Null texts have no words, an
    item without words is never found, repeated items count once by id, and a
    null item id reads as an empty one. A column of `docs` named found is
    replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.withColumn("found", F.lit(None).cast("struct<n_words:bigint,hits:array<struct<start:bigint,end:bigint>>,items:array<string>>"))
    for k, block in enumerate(_blocks(items, item_id, item_text, block_words)):
        frequency = _document_frequency(docs, text, {w for _, words in block for w in words})
        if k:
            docs = stored(docs, "benchmark_items_found")
        docs = docs.withColumn("found", _search(docs.sparkSession, block, frequency, size)(F.col(text), F.col("found")))
    return docs


def _search(spark: SparkSession, block: list, frequency: dict[bytes, int], size: int):
    shared = spark.sparkContext.broadcast((block, frequency))

    @F.arrow_udf("struct<n_words:bigint,hits:array<struct<start:bigint,end:bigint>>,items:array<string>>")
    def search(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = WindowIndex(*shared.value, size)
        for texts, earlier in columns:
            rows = []
            for text, before in zip(texts.to_pylist(), earlier.to_pylist()):
                words = words_of(text)
                hits, items = index.search(words)
                if before:
                    hits = merged(hits + [(h["start"], h["end"]) for h in before["hits"]])
                    items |= set(before["items"])
                rows.append({"n_words": len(words), "hits": [{"start": a, "end": b} for a, b in hits], "items": sorted(items)})
            yield pa.array(rows, FOUND)

    return search


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words repeat a benchmark item, and
    which items."""
    found = find_benchmark_items(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                 read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["start"])
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.size("found.hits") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without those that repeat a window of any benchmark item."""
    found = find_benchmark_items(docs.withColumnRenamed("found", "_found"), items)
    return found.where(F.size("found.hits") == 0).drop("found").withColumnRenamed("_found", "found")
