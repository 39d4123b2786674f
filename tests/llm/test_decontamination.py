"""Hit words and items against a brute-force search of every window."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sensorium.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def slow_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def slow_overlap(text, items):
    words, hit, found = slow_words(text), set(), set()
    for item, item_text in items:
        own = slow_words(item_text)
        for window in ([own[i:i + 10] for i in range(max(1, len(own) - 9))] if own else []):
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    vocabulary = [*"abcdefgh", "é", "Ünder", "x1", "42"]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 9, 10, 11, 25])))) for k in range(30)]
    items = [(k, t) for k, t in items if len(t) != 1] + [(99, None), (98, "...!"), (5, items[5][1])]
    docs = []
    for k in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30)))]
        for _, text in rng.sample(items, 3):
            own = (text or "").split(" ")
            cut = rng.randrange(3)
            parts += [rng.choice([", ", "\n"]).join(own[cut:]).upper(), "zz"]
        docs.append((k, rng.choice([" ", " - "]).join(parts)))
    return docs + [(100, None), (101, ""), (102, docs[0][1]), (102, docs[0][1])], items


@pytest.mark.parametrize("block_words", [10**6, 60])
def test_overlap_equals_brute_force(spark, tables, block_words):
    docs, items = tables
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("other")),
        spark.createDataFrame(items, "item_id long, text string"), block_words=block_words).collect()
    assert len(found) == len(docs)
    for r in found:
        n_words, n_hit, items_found = slow_overlap(r.text, items)
        assert (r.found.n_words, sum(h.end - h.start for h in r.found.hits), r.found.items) == (n_words, n_hit, items_found)


def test_report_and_filter(spark, tables, tmp_path):
    docs, items = tables
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = dict(docs)
    rows = decontamination.benchmark_overlap(spark, str(tmp_path)).collect()
    for r in rows:
        n_words, n_hit, found = slow_overlap(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(found), n_hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
    kept = decontamination.drop_contaminated(*(spark.read.parquet(str(tmp_path / f"{t}.parquet")) for t in ("documents", "benchmark")))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in rows if not r.contaminated)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert decontamination.find_benchmark_items(docs.limit(0), items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()
