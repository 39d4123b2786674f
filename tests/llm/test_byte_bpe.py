"""Token ids equal the tiktoken library's and decode to the text."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sensorium.llm import byte_bpe

ODD = ["", " ", "\n\n  x", "don't we'll", "a\x1c\x1f b", "é漢字😀", "a" * 3000, "ab " * 500, " " * 700, "\x00\x00", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(own.encode_ordinary(text), "<u4").tobytes()


def random_texts() -> list[str]:
    rng = random.Random(2)
    return ["".join(rng.choices("abcdeéß 漢字\n\t12.!?😀'", k=rng.randrange(900))) for _ in range(200)]


def test_ids_equal_library(ranks, reference):
    bpe = byte_bpe.ByteBpe(ranks)
    texts = ODD + random_texts()
    found = bpe.encode_batch(texts)
    assert found == [reference(t) for t in texts]
    token_of = byte_bpe.tokens_by_id(ranks)
    assert [byte_bpe.decode(f, token_of).decode() for f in found] == texts


def test_small_piece_cache_changes_nothing(ranks, monkeypatch):
    whole = byte_bpe.ByteBpe(ranks).encode_batch(random_texts())
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 10)
    monkeypatch.setattr(byte_bpe, "CHARS_AT_ONCE", 500)
    monkeypatch.setattr(byte_bpe, "MATRIX_BYTES", 6)
    assert byte_bpe.ByteBpe(ranks).encode_batch(random_texts()) == whole


def test_tokenize_table(spark, reference):
    rows = [(k, t, "old") for k, t in enumerate([*ODD, None, "x", "x"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = byte_bpe.tokenize(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.token_ids == reference(r.text or "")
        assert r.n_tokens == len(r.token_ids) // 4
    assert byte_bpe.tokenize(docs.limit(0)).count() == 0


def test_decoding_a_column(spark):
    tokenizer = byte_bpe.Tokenizer(spark)
    docs = spark.createDataFrame([(t,) for t in ODD], "text string").withColumn("ids", tokenizer.encode(F.col("text")))
    assert all(r.back.decode() == r.text for r in docs.withColumn("back", tokenizer.decode(F.col("ids"))).collect())


def test_round_trip_digests(spark, tmp_path, reference):
    spark.createDataFrame([(k, t) for k, t in enumerate([*ODD, None])], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    for r in byte_bpe.token_round_trip(spark, str(tmp_path)).collect():
        text = [*ODD, None][r.doc_id] or ""
        assert r.ids_sha256 == hashlib.sha256(reference(text)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
