"""Ordered per-key operators cut keys into seq-range chunks; with tiny chunks
they must still equal a plain fold over each key in arrival order."""

import math
import random
from collections import defaultdict

import pytest

from sensorium.operators import alerts, rolling, watermarks, windows, words
from tests.data import readings

CHUNK_SIZES = [1, 7, 1000]


def make_rows(seed: int, n: int = 300):
    """Random readings: a hot key, copies (same seq), nulls, NaN, equal values."""
    rnd = random.Random(seed)
    rows, seq = [], 1000
    for _ in range(n):
        seq += rnd.randint(1, 50)
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 6)}"
        ts = None if rnd.random() < 0.05 else 1_000 + rnd.randint(0, 400)
        r = rnd.random()
        temp = None if r < 0.05 else float("nan") if r < 0.08 else float(rnd.choice([10, 20, 20, 35, 50]))
        rows.append((seq, key, ts, temp))
        if rnd.random() < 0.1:
            rows.append((seq, key, ts, temp))
    rnd.shuffle(rows)
    return rows


def by_key(rows, valid_only=False, need_ts=False):
    seen, keys = set(), defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        if r[0] in seen:
            continue
        seen.add(r[0])
        if valid_only and (r[3] is None or math.isnan(r[3])):
            continue
        if need_ts and r[2] is None:
            continue
        keys[r[1]].append(r)
    return keys


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return make_rows(request.param)


@pytest.mark.parametrize("chunk", CHUNK_SIZES)
def test_counter_and_running_max(spark, rows, chunk):
    df = readings(spark, rows)
    want_count, want_max, want_by, want_reduce = {}, {}, {}, {}
    for key, rs in by_key(rows).items():
        for i, r in enumerate(rs):
            want_count[r[0]] = i + 1
    for key, rs in by_key(rows, valid_only=True).items():
        best, top = None, None
        for r in rs:
            top = r[3] if top is None else max(top, r[3])
            if best is None or r[3] > best[3]:
                best = r
            want_max[r[0]] = (rs[0][2], top)
            want_by[r[0]] = (best[0], best[2], best[3])
            want_reduce[r[0]] = (r[2], top)
    assert {r.seq: r["count"] for r in rolling.keyed_counter(df, chunk).collect()} == want_count
    assert {r.seq: (r.timestamp, r.temperature) for r in rolling.rolling_max(df, chunk).collect()} == want_max
    assert {r.seq: (r.max_seq, r.timestamp, r.temperature)
            for r in rolling.rolling_max_by(df, chunk).collect()} == want_by
    assert {r.seq: (r.timestamp, r.temperature)
            for r in rolling.rolling_reduce_max(df, chunk).collect()} == want_reduce


@pytest.mark.parametrize("chunk", CHUNK_SIZES)
def test_alerts(spark, rows, chunk):
    df = readings(spark, rows)
    want_jump, want_silence, want_rise = set(), set(), []
    for key, rs in by_key(rows, valid_only=True).items():
        for prev, cur in zip(rs, rs[1:]):
            if abs(cur[3] - prev[3]) >= 10.0:
                want_jump.add((cur[0], cur[3] - prev[3]))
    for key, rs in by_key(rows, need_ts=True).items():
        for cur, nxt in zip(rs, rs[1:] + [None]):
            if nxt is None or nxt[2] >= cur[2] + 10:
                want_silence.add((cur[0], cur[2] + 10))
    for key, rs in by_key(rows, valid_only=True, need_ts=True).items():
        last, deadline = None, None
        for r in rs:
            t, temp = r[2], r[3]
            if deadline is not None and t >= deadline:
                want_rise.append((key, deadline))
                last, deadline = None, None
            if deadline is None and (last is None or temp > last):
                deadline = t + 10
            elif last is not None and temp < last:
                deadline = None
            last = temp
        if deadline is not None:
            want_rise.append((key, deadline))
    assert {(r.seq, r.change) for r in alerts.jump_alert(df, 10.0, chunk).collect()} == want_jump
    assert {(r.seq, int(r.alert_time.timestamp()))
            for r in alerts.silence_alert(df, 10, chunk).collect()} == want_silence
    got_rise = sorted((r.id, int(r.alert_time.timestamp()))
                      for r in alerts.sustained_rise_alert(df, 10, chunk).collect())
    assert got_rise == sorted(want_rise)


@pytest.mark.parametrize("chunk", CHUNK_SIZES)
def test_arrival_numbers_and_watermarks(spark, rows, chunk):
    df = readings(spark, rows)
    distinct = sorted({r[0] for r in rows})
    got = {r.seq: r.n for r in rolling.global_arrival_number(df, chunk).collect()}
    assert got == {s: i + 1 for i, s in enumerate(distinct)}
    first = {}
    for r in sorted(rows, key=lambda r: r[0]):
        first.setdefault(r[0], r)
    prior, want = None, {}
    for s in distinct:
        r = first[s]
        if r[2] is None:
            continue
        want[s] = prior
        prior = r[2] if prior is None else max(prior, r[2])
    got = {r.seq: r._prior_max for r in watermarks.with_prior_max(df, chunk).collect()}
    assert got == want


@pytest.mark.parametrize("chunk", CHUNK_SIZES)
def test_sessions_and_count_windows(spark, rows, chunk):
    df = readings(spark, rows)
    want_sessions = set()
    for key, rs in by_key(rows, need_ts=True).items():
        times = sorted(r[2] for r in rs)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > 1:
                want_sessions.add((key, start, prev + 1, n))
                start, n = t, 0
            prev, n = t, n + 1
        want_sessions.add((key, start, prev + 1, n))
    got = {(r.id, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r["count"])
           for r in windows.session_count(df, 1, chunk).collect()}
    assert got == want_sessions
    want_sliding, want_tumbling = {}, set()
    for key, rs in by_key(rows, valid_only=True).items():
        temps = [r[3] for r in rs]
        for k in range(2, len(rs) + 1, 2):
            part = temps[max(0, k - 5):k]
            want_sliding[rs[k - 1][0]] = (len(part), sum(part) / len(part))
        for g in range(len(rs) // 4):
            part = rs[g * 4:(g + 1) * 4]
            want_tumbling.add((key, g + 1, part[0][0], part[-1][0], sum(r[3] for r in part) / 4))
    got = {r.seq: (r.n, r.avg_temp) for r in windows.count_window_sliding(df, 5, 2, chunk).collect()}
    assert got.keys() == want_sliding.keys()
    for s, (n, avg) in want_sliding.items():
        assert got[s][0] == n and got[s][1] == pytest.approx(avg)
    got = {(r.id, r.window_no, r.first_seq, r.last_seq, round(r.avg_temp, 9))
           for r in windows.count_window_tumbling(df, 4, chunk).collect()}
    assert got == {(k, w, a, b, round(v, 9)) for k, w, a, b, v in want_tumbling}


@pytest.mark.parametrize("chunk", CHUNK_SIZES)
def test_history_and_running_words(spark, rows, chunk):
    df = readings(spark, rows)
    want = {key: [r[3] for r in rs] for key, rs in by_key(rows).items()}
    got = {r.id: r.temperatures for r in rolling.keyed_history(df, chunk).collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert [("nan" if v is not None and math.isnan(v) else v) for v in got[key]] == \
               [("nan" if v is not None and math.isnan(v) else v) for v in want[key]]
    rnd = random.Random(3)
    vocab = ["a", "a", "a", "b", "c", ""]
    text = [(i, " ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 6)))) for i in range(60)]
    lines = spark.createDataFrame(text, "line_id long, value string")
    seen, want_words = defaultdict(int), {}
    for line_id, value in text:
        pieces = value.split(" ") if value else [""]
        while pieces and pieces[-1] == "" and value:
            pieces.pop()
        for pos, w in enumerate(pieces):
            seen[w] += 1
            want_words[(line_id, pos)] = (w, seen[w])
    got = {(r.line_id, r.position): (r.word, r["count"])
           for r in words.running_word_count(lines, chunk).collect()}
    assert got == want_words
