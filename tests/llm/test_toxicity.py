"""The automaton against plain edit distances, and held-out accuracy. The
insults are mild stand-ins made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from sensorium.llm import toxicity

TERMS = {"dunce": 3.0, "nitwit": 2.0, "oaf": 4.0, "blockhead": 1.0, "block": 0.5}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def slow_weight(word):
    exact = [w for t, w in TERMS.items() if word.startswith(t)]
    near = [w * toxicity.EDIT_DISCOUNT ** distance(word, t) for t, w in TERMS.items() if distance(word, t) <= toxicity.edits_allowed(t)]
    return max(exact + near, default=0.0)


def test_automaton_equals_edit_distance():
    rng, lexicon = random.Random(3), toxicity.Lexicon(TERMS)
    words = ["", *TERMS, "dunces", "dunc", "oa", "é" * 4]
    for term in TERMS:
        for _ in range(400):
            letters = list(term)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(letters) + 1)
                letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "e", "oa"])
            words.append("".join(letters))
    for word in words:
        assert lexicon.weight_of(word) == pytest.approx(slow_weight(word)), word
    assert lexicon.matches(set(words)) == {w: pytest.approx(slow_weight(w)) for w in set(words) if slow_weight(w)}


def test_quoted_terms_count_less():
    lexicon = toxicity.Lexicon(TERMS)
    meant, quoted = (toxicity.context_features(t, lexicon) for t in ("you dunce , go", 'he said "dunce" , go'))
    assert 0 < quoted[0] < meant[0]
    assert toxicity.context_features("", lexicon) == (0.0,) * toxicity.N_FEATURES


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    words = ["river", "stone", "cloud", "maple", "train", "paper", "violet", "dance", "the", "of"]
    docs, labels = [], []
    for k in range(600):
        own, toxic = rng.choices(words, k=rng.randrange(5, 60)), int(k % 5 == 0)
        if toxic:
            for _ in range(3):
                own.insert(rng.randrange(len(own)), rng.choice(["dunce", "nitwit", "blockheads"]))
        docs.append((k, " ".join(own), "x"))
        labels.append((k, toxic))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, "you dumce and nitwitt , blockhaed", "x"), (7, docs[7][1], "x")]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame([*labels, (1, None), (None, 1)], "doc_id long, toxic int"))


def test_held_out_documents(tables, spark, tmp_path):
    docs, labels = tables
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = toxicity.held_out_toxicity(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        if r.held_out and r.doc_id < 600:
            assert r.predicted == int(r.doc_id % 5 == 0), r
    assert {r.doc_id: r.predicted for r in rows if r.doc_id >= 1000} == {1000: 0, 1001: 0, 1002: 1}


def test_filter_and_degenerate_labels(tables):
    docs, labels = tables
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.where("doc_id < 600 and doc_id % 5 = 0").count() == 0
    assert kept.where("doc_id < 600 and doc_id % 5 != 0").count() == 481
    assert toxicity.drop_toxic(docs, labels.where(F.lit(False))).count() in (0, docs.count())
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0
