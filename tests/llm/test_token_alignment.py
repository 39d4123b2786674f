"""Token alignment against whole texts aligned token by token."""

import os
import random
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorium.llm import token_alignment
from sensorium.llm.token_alignment import Aligner, Fragment


@pytest.fixture(scope="module")
def aligner() -> Aligner:
    return Aligner(os.environ["TOKENIZER_DIR"])


def texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["the", "unbelievable", "naïve", "漢字かな", "don't", "x=1;", "a\nb", "tab\there", "<|endoftext|>", "</s>", "🙂",
             "\x1c", "ﬁ", "\x00", "two  spaces", " lead", "trail ", "　", "1234567", "ß" * 40]
    made = [rng.choice(["", " "]) + " ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(60)]
    return [*made, None, "", " ", "  ", "▁", "a ▁ b", "a▁ b", made[0], " ".join(rng.choices(words, k=600)), "x" * 3000]


def tokens(aligner: Aligner, text: str | None) -> tuple[list[int], list[int]]:
    """Both tokenizers over the whole text at once."""
    text = text or ""
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    raw = (" " + text).encode()
    if not text or b"".join(aligner.raw_a[i] for i in a) != raw or b"".join(aligner.raw_b[i] for i in b) != raw:
        return [], []
    return a, b


def spans(ids: list[int], raw: list[bytes]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(raw[i])))
        at += len(raw[i])
    return out


def slow_alignment(aligner: Aligner, text: str | None) -> tuple[int, int, int, str, list[tuple[int, int]]]:
    a, b = tokens(aligner, text)
    a, b = spans(a, aligner.raw_a), spans(b, aligner.raw_b)
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = [",".join(str(i) for i, _, e in a if low < e <= high) + "|" + ",".join(str(i) for i, _, e in b if low < e <= high)
              for low, high in zip([0, *cuts], cuts)]
    starts = {}
    for i, s, e in b:
        for at in range(s, e):
            starts[at] = (i, s)
    links = [(i, j) for i, s, e in a for j, _ in sorted({starts[at] for at in range(s, e)}, key=lambda x: x[1])]
    return len(a), len(b), len(groups), ";".join(groups), links


def test_token_bytes_give_back_texts(aligner):
    for text in texts():
        if text:
            assert b"".join(aligner.raw_a[i] for i in aligner.a.encode(text, add_special_tokens=False).ids) == text.encode()


def test_fragments_join_in_any_order(aligner):
    rng = random.Random(1)
    text = "unbelievable naïve漢字かな x=1;y 1234567"
    a, b = (np.frombuffer(ids, np.int32) for ids in next(aligner.tokens([text])))
    whole = aligner.join(Fragment(closed=True), aligner.fragment(a, b))
    size = len(text.encode()) + 1
    for _ in range(100):
        edges = sorted(rng.sample(range(1, size), 5))
        parts = [aligner.fragment(a, b, low, high) for low, high in zip([0, *edges], [*edges, size])]
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at:at + 2] = [aligner.join(*parts[at:at + 2])]
        assert aligner.join(Fragment(closed=True), parts[0])[:8] == whole[:8]
    assert reduce(aligner.join, [Fragment(), whole, Fragment()]) == whole


@pytest.mark.parametrize("range_bytes", [7, 100, 1 << 16])
def test_alignment_equals_whole_texts(spark, aligner, range_bytes):
    rows = list(enumerate(texts() if range_bytes > 7 else texts()[:12], 1))
    rows = [(i, t, "kept") for i, t in [*rows, (None, "no id")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    aligned = token_alignment.align(docs, range_bytes=range_bytes).withColumn("row", F.monotonically_increasing_id())
    scored = token_alignment.with_pair_scores(token_alignment.stored(aligned, "test"), common_pairs=50)
    expected = {i: slow_alignment(aligner, t) for i, t, _ in rows}
    held: dict[tuple, int] = {}
    for *_, links in expected.values():
        for pair in set(links):
            held[pair] = held.get(pair, 0) + 1
    best: dict[int, int] = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    found = scored.collect()
    assert len(found) == len(rows)
    for r in found:
        n_a, n_b, n_groups, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links) == (n_a, n_b, n_groups, groups, len(links))
        assert r.n_best == sum(held[p] == best[p[0]] for p in links)
        assert r.count_sum == sum(held[p] for p in links)


def test_no_documents(spark):
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string")).count() == 0
