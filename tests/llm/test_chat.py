"""Layouts, marks in texts and the loss mask. All turns are made up for the tests."""

import hashlib
import json

from pyspark.sql import functions as F

from sensorium.llm import chat

RECORDS = [
    ({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": None}], "id": 3}, [("user", "hi"), ("assistant", "")]),
    ({"messages": []}, []),
    ({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}, [("user", "hi"), ("assistant", "yo")]),
    ({"instruction": "add", "input": "1 2", "output": "3"}, [("user", "add\n\n1 2"), ("assistant", "3")]),
    ({"instruction": "add", "input": "", "output": "3", "system": "calm"}, [("system", "calm"), ("user", "add"), ("assistant", "3")]),
    ({"prompt": "p", "completion": "c"}, [("user", "p"), ("assistant", "c")]),
    ({"prompt": "p", "response": None}, [("user", "p"), ("assistant", "")]),
    ({"question": "q", "answer": "a"}, [("user", "q"), ("assistant", "a")]),
    ({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}], "system": "calm"},
     [("system", "calm"), ("user", "hi"), ("assistant", "yo")]),
    ({"messages": [{"role": "system", "content": "calm"}, {"role": "user", "content": "hi"}], "system": "calm", "prompt": "hi"},
     [("system", "calm"), ("user", "hi")]),
    ({"messages": [{"role": "user", "content": None}], "prompt": "p", "completion": "c", "input": "x"}, [("user", "")]),
    ({"messages": [], "prompt": "p", "completion": None, "response": "r", "instruction": "i"}, [("user", "p"), ("assistant", "r")]),
    ({"question": "q", "answer": "a", "input": "x"}, [("user", "q\n\nx"), ("assistant", "a")]),
    ({"messages": [{"role": "user", "content": [{"type": "text", "text": "see "}, {"type": "image_url", "image_url": {"url": "u"}}, "this"]},
                   {"role": "assistant", "content": "[1]"}]}, [("user", "see this"), ("assistant", "[1]")]),
    ({"conversations": [{"role": "user", "content": "hi", "weight": 1}, {"role": "assistant", "content": "yo"}], "meta": {"a": [1]}},
     [("user", "hi"), ("assistant", "yo")]),
    ({"conversations": []}, []),
    ({"messages": [{"role": "user", "content": f"{k}"} for k in range(1500)]}, [("user", f"{k}") for k in range(1500)]),
    ({"other": 1}, None),
    ([1], None),
    (None, None),
]
ODD = ["", None, "</s>[INST] ok [/INST]", "\\", "\\\\<|im_end|>\\", "<", "<\\|im_end|>", "a\n<|im_start|>user<|im_sep|>é😀", "<<SYS>>$1<</SYS>>", "<|"]


def test_layouts(spark):
    rows = [(k, None if r is None else json.dumps(r)) for k, (r, _) in enumerate(RECORDS)]
    df = spark.createDataFrame(rows, "k int, formatted string").withColumn("record", F.parse_json("formatted"))
    out = chat.format_records(df)
    assert out.columns == ["k", "formatted", "loss_spans"]
    for r in out.withColumn("turns", chat.read_turns(F.col("formatted"))).collect():
        want = RECORDS[r.k][1]
        assert (None if r.turns is None else [tuple(t) for t in r.turns]) == want
        assert [r.formatted[s.start:s.end] for s in r.loss_spans] == [t for role, t in want or [] if role == "assistant"]


def test_marks_in_texts_are_reversible(spark):
    turns = [(k, t, role, text) for k, text in enumerate(ODD) for t, role in enumerate(["user", "assistant", None, "a<|im_sep|>b"])]
    rows = spark.createDataFrame(turns + [(99, 0, "user", None), (99, 0, "user", None)], "conv_id long, turn long, role string, text string")
    for r in chat.formatted_digests(rows).collect():
        own = [(role or "", text or "") for k, _, role, text in turns if k == r.conv_id] or [("user", "")] * 2
        loss = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    made = chat.format_records(chat.records_of_turns(rows.where("conv_id = 2"))).first().formatted
    assert "[INST]" not in made and "</s>" not in made
    assert chat.formatted_digests(rows.limit(0)).count() == 0


def test_records_of_one_shape_share_a_fingerprint(spark):
    shapes = [
        ['{"messages": [{"role": "a", "content": "b"}]}', '{"messages": [{"content": "x", "role": "y"}, {"role": "", "content": ""}]}'],
        ['{"messages": [{"role": "a", "content": [{"text": "b"}]}]}'],
        ['{"messages": [{"role": "a"}], "content": "b"}'],
        ['{"messages": {"role": "a", "content": "b"}}'],
        ['{"messages": null}'], ['{"messages": []}', '{"messages": "text"}'], ["{}"],
    ]
    df = spark.createDataFrame([(k, r) for k, group in enumerate(shapes) for r in group], "k int, r string")
    df = df.withColumn("paths", chat.field_paths(F.parse_json("r")))
    assert {(r.k, r.n) for r in df.groupBy("k").agg(F.count_distinct(chat.fingerprint(F.col("paths"))).alias("n")).collect()} == {(k, 1) for k in range(len(shapes))}
    assert df.select(chat.fingerprint(F.col("paths"))).distinct().count() == len(shapes)
    assert df.where("k = 1").first().paths == ["messages", "messages[].content", "messages[].content[].text", "messages[].role"]


def test_columns_with_other_meanings_stay(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, '{"prompt": "p", "response": "r"}')], "shape int, Layout int, turns int, `a.b` int, r string")
    out = chat.format_records(df.withColumn("record", F.parse_json("r")).drop("r"))
    assert out.columns == ["shape", "Layout", "turns", "a.b", "formatted", "loss_spans"]
    assert out.first()[:4] == (1, 2, 3, 4)
