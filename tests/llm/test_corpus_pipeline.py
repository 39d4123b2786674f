"""The stages in a row, on the smallest tables and on empty and odd ones."""

import os

import corpus_pipeline
from sensorium.llm import byte_bpe


def test_whole_run(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    out = corpus_pipeline.run(spark, tables).collect()
    assert 0 < len(out) < docs.count()
    assert len({r.doc_id for r in out}) == len(out)
    token_of = byte_bpe.tokens_by_id(byte_bpe.read_ranks())
    for r in out:
        assert byte_bpe.decode(r.token_ids, token_of).decode() == r.text
        assert len(r.text) == r.n_chars and "@mail" not in r.text


def test_stages_keep_columns_and_accept_odd_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "a", 0), (None, "some words here", None, "b", 3),
                                 (3, "other words", "en", "a", 11), (3, "other words", "en", "a", 11)], schema)
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, tables)
            assert docs.columns == odd.columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() == docs.count()
