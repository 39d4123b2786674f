"""Identifiers against Python's regular expressions, and words that reveal them.
All names, addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sensorium.llm import pii

SLOW = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def slow_spans(text):
    out = []
    for kind, pattern in SLOW.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def texts():
    rng = random.Random(6)
    parts = ["a.b@c.de", "x@y", "x@y.z_w@q.rs", "@", ".", "-", " ", "+", "é😀", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.2.3.04",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (212) 555-0199", "+49 30 12345678", "(", ")", "7", "12", "word", "A_b"]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(300)]
    many = " ".join(f"u{k}@m.example 10.1.{k % 300}.7" for k in range(700))
    return [*made, many, "a" * 30_000 + "@", "a." * 5000 + "@b" + ".c" * 5000, "", None, " "]


def spans_of(rows):
    return {r.doc_id: [tuple(s) for s in r.private_spans] for r in rows}


def test_identifiers_equal_plain_patterns(spark):
    docs = spark.createDataFrame([*enumerate(texts())], "doc_id long, text string").withColumn("email", F.lit("own"))
    rows = pii.find_private_spans(docs).collect()
    assert rows[0].email == "own"
    found = spans_of(rows)
    for k, text in enumerate(texts()):
        assert [s for s in found[k] if "term" not in s[0]] == slow_spans(text), text


@pytest.fixture(scope="module")
def revealing(spark):
    filler = ["river", "stone", "cloud", "maple", "train", "paper", "violet", "window"]
    rng = random.Random(1)
    rows = [f"{' '.join(rng.sample(filler, 5))} Quibblesnort wrote from q{1}@mail.example {' '.join(rng.sample(filler, 3))}" for _ in range(6)]
    rows += [" ".join(rng.sample(filler, 6)) for _ in range(40)] + ["a quibblesnort again", None]
    rows += [f"copied uniqueword near z9@mail.example {filler[0]}"] * 30
    return spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")


def test_words_that_reveal_an_identifier(spark, revealing):
    terms = {r.term: r.disclosure for r in pii.disclosing_terms(revealing).collect()}
    assert terms["quibblesnort"] == pytest.approx(6 / 7)
    assert not {"river", "stone", "uniqueword", "copied"} & set(terms)
    found = spans_of(pii.find_private_spans(revealing).collect())
    assert ("term", 2, 14) in found[46]
    assert pii.redact(revealing).where("doc_id = 46").first().text == "a [TERM] again"


def test_short_names_and_documents_without_an_id(spark):
    filler = ["river", "stone", "cloud", "maple", "train", "paper", "violet", "window"]
    rng = random.Random(2)
    rows = [(k, f"{' '.join(rng.sample(filler, 5))} Kim wrote from k1@mail.example {' '.join(rng.sample(filler, 3))}") for k in range(6)]
    rows += [(k, f"{' '.join(rng.sample(filler, 6))} to") for k in range(10, 50)] + [(None, "a Kim again"), (60, "ask Kim")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.term for r in pii.disclosing_terms(docs).collect()} >= {"kim"}
    found = {r.text: [tuple(s) for s in r.private_spans] for r in pii.find_private_spans(docs).where("doc_id is null or doc_id = 60").collect()}
    assert found == {"a Kim again": [("term", 2, 5)], "ask Kim": [("term", 4, 7)]}


def test_redaction(spark):
    text = "mail a.b@c.de or +1 (212) 555-0199, not 1.2.3.400 é a@b.cd"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x"), (3, "clean", "x")], "doc_id long, text string, ip string")
    out = pii.redact(docs)
    assert out.columns == ["doc_id", "text", "ip"]
    assert {r.text for r in out.collect()} == {"mail [EMAIL] or [PHONE], not 1.2.3.400 é [EMAIL]", None, "", "clean"}
    assert pii.redact(docs.limit(0)).count() == 0


def test_report(spark, tmp_path):
    spark.createDataFrame([*enumerate(texts())], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in pii.private_span_report(spark, str(tmp_path)).collect():
        want = slow_spans(texts()[r.doc_id])
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.spans.startswith(text)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in want) for kind in SLOW]
