"""Held-out accuracy, what co-training adds, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorium.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, quality_score string"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(9)
    words = ["river", "stone", "cloud", "maple", "train", "paper", "violet", "window", "the", "of", "and"]
    docs = []
    for k in range(900):
        text = " ".join(rng.choices(words, k=rng.randrange(20, 80)))
        if k % 3 == 0:
            text = rng.choice([text.replace(" ", "$$ "), (words[k % 7] + " ") * 60, text.upper() + "!!"])
        docs.append((k, text, rng.choice(["en", None]), rng.choice("ab") if k % 3 else rng.choice("bc"), ""))
    docs += [(1000, None, None, None, ""), (1001, "", "en", "a", ""), (5, docs[5][1], "en", "a", "")]
    labels = [(k, int(k % 3 > 0)) for k in range(0, 900, 2)] + [(2, None), (None, 1)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_documents(tables, spark, tmp_path):
    docs, labels = tables
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count()
    assert all(0 <= s <= 1 for r in rows for s in (r.text_score, r.metadata_score, r.quality_score))
    judged = [r.keep == (r.doc_id % 3 > 0) for r in rows if r.held_out and r.doc_id < 900]
    assert np.mean(judged) > 0.95


def test_text_view_reads_words_and_their_order():
    """Both kinds of text have the same letters and words; only neighbours differ."""
    rng = random.Random(2)
    texts, good = [], []
    for k in range(400):
        parts = rng.choices(["dog bites man", "salt eats slat"] if k % 2 else ["man bites dog", "slat eats salt"], k=12)
        texts.append(" . ".join(parts))
        good.append(k % 2)
    x, y = np.array([quality.text_features(t) for t in texts]), np.array(good, float)
    model = quality.fit_logistic(x[:300], y[:300])
    assert np.mean((model.probability(x[300:]) > 0.5) == y[300:]) > 0.95


def test_word_shares_of_odd_texts(monkeypatch):
    for text in (b"", b" \n ", b"\x00"):
        assert quality.word_shares(text).sum() == 0
    assert (quality.word_shares(b"  One two\n") == quality.word_shares(b"one  TWO")).all()
    text = b"some words " * 500
    whole = quality.word_shares(text)
    monkeypatch.setattr(quality, "BLOCK_BYTES", 1100)
    assert np.abs(quality.word_shares(text) - whole).max() < 0.02


def test_views_teach_each_other():
    rng = np.random.default_rng(4)
    truth = rng.integers(0, 2, 4000)
    views = [truth[:, None] * 2.5 + rng.normal(size=(4000, 1)), np.hstack([truth[:, None] * 1.5 + rng.normal(size=(4000, 1)), rng.normal(size=(4000, 20))])]
    accuracy = []
    for rounds in (0, 4):
        model = quality.co_train([v[:80] for v in views], truth[:80].astype(float), [v[80:2000] for v in views], rounds)
        accuracy.append(np.mean((model.metadata.probability(views[1][2000:]) > 0.5) == truth[2000:]))
    assert accuracy[1] > accuracy[0]


def test_degenerate_tables(tables):
    docs, labels = tables
    model = quality.fit_quality(docs, labels.where(F.lit(False)))
    assert quality.score_quality(docs, model).count() == docs.count()
    assert quality.score_quality(docs, model).columns[:4] == ["doc_id", "text", "lang", "source"]
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels)).count() == 0
