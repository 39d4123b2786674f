"""The filter audit against removal in every order, one document at a time."""

import random
from itertools import permutations

from sensorium.llm import filter_audit

WORDS = ["one", "two", "Three", "x\x1cy", "É", "SHOUT"] + [f"w{n}" for n in range(80)]


def documents() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for i in range(150):
        words = rng.choices(WORDS[:rng.choice([3, 40, 86])], k=rng.choice([0, 5, 49, 50, 90]))
        text = rng.choice([" ", "\n", " \x0b\t"]).join(words) + rng.choice(["", "", " #", "*"])
        rows.append((i, rng.choice([text, "same text", None, ""]), rng.choice(["a", "b", None]), "kept"))
    rows.append((200, " ".join(f"long{n}" for n in range(100_000)), "a", "kept"))
    return rows


def failures(rows: list[tuple]) -> dict[int, set[str]]:
    found = {}
    for i, text, *_ in rows:
        text = text or ""
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        found[i] = {name for name, failed in (
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
            ("C", 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text)), ("D", any(c in "#$%&*|" for c in text)),
            ("E", any(j < i and (other or "") == text for j, other, *_ in rows))) if failed}
    return found


def replay(rows: list[tuple], good: set[int], toxic: set[int]) -> set[tuple]:
    fails, out = failures(rows), []
    shares: dict[tuple, int] = {}
    for part in {r[2] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                left -= gone
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                out.append((part, "".join(order), step, len(left), len(gone),
                            sum(name in fails[i] for i in ids) - len(gone), sum(fails[i] == {name} for i in ids),
                            len(gone & good), len(gone & toxic)))
    return {(*r, shares[r[0], r[1][r[2] - 1]]) for r in out}


def test_every_order_equals_replay(spark):
    rows = documents()
    labels = [(i, i % 3 == 0 and 1 or 0, i % 7 == 0 and 1 or None) for i in range(0, 150, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask string")
    masks = filter_audit.with_labels(filter_audit.failure_masks(docs),
                                     spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = [tuple(r) for r in filter_audit.audit(masks).collect()]
    assert len(found) == 3 * 600
    assert set(found) == replay(rows, {i for i, q, _ in labels if q}, {i for i, _, t in labels if t})


def test_rows_without_id_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "same", "a"), (None, "same", "a"), (1, "same", "a"), (1, "same", "a"),
                                  (2, "same", "a")], "doc_id long, text string, source string")
    masks = sorted((r.doc_id or 0, r.mask >> 4) for r in filter_audit.failure_masks(docs).collect())
    assert masks == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 1)]


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.with_labels(filter_audit.failure_masks(docs), labels)).count() == 0
