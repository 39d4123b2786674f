"""Removal of repeated passages against a table of all passages."""

import random
from collections import Counter

import pytest

from sensorium.llm import repeated_passages

WIDTH = repeated_passages.PASSAGE_BYTES


def slow_removal(texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    seen = Counter(t[i:i + WIDTH] for t in texts for i in range(len(t) - WIDTH + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - WIDTH + 1):
            if seen[t[i:i + WIDTH]] > 1:
                gone[i:i + WIDTH] = [True] * WIDTH
        edges = [i for i in range(len(t) + 1) if (i > 0 and gone[i - 1]) != (i < len(t) and gone[i])]
        out.append((len(t), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone) if not g)))
    return out


def texts() -> list[str | None]:
    rng = random.Random(8)
    words = [f"wörd{n}" for n in range(3000)]
    prose = [" ".join(rng.choices(words, k=rng.randrange(10, 300))) for _ in range(60)]
    shared = prose[0][:WIDTH + 30] + " " + prose[1]
    made = []
    for text in prose:
        at = rng.randrange(len(text))
        made += [text, text[:at] + rng.choice([shared, shared[7:], prose[2][5:290], "x", text[:250]]) + text[at:]]
    edge = "".join(rng.choices("abcdef", k=WIDTH))
    return [*made, *made[:5], None, "", "short", edge, "1" + edge, edge + "2", edge[1:] + "3", edge[:-1] + "4", "a" * 900,
            "b" * WIDTH, "ab" * 300, "\x00" * 450, "漢" * 100, " ".join(rng.choices(words, k=2000)) * 2]


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 3000, 500])
def test_removal_equals_brute_force(spark, chunk_bytes):
    rows = [(i if i % 50 else None, t, "kept") for i, t in enumerate(texts(), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string").repartition(3, "doc_id")
    found = repeated_passages.remove_repeats(repeated_passages.stored(docs, "test"), chunk_bytes).collect()
    expected = [(i, *r) for (i, *_), r in zip(rows, slow_removal([(t or "").encode() for _, t, _ in rows]))]
    key = repr
    assert sorted([(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found], key=key) == sorted(expected, key=key)


def test_no_documents(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
