"""Fingerprints and groups of near copies against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorium.llm import simhash

SCHEMA = "doc_id long, text string, fp string, id string"


def slow_fingerprint(text: str) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(rows: list[tuple[int, str]]) -> set[tuple[int, int]]:
    prints = [(i, slow_fingerprint(t or "")) for i, t in rows]
    component = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4 and component[j] < component[i]:
                    component[i], changed = component[j], True
    return set(component.items())


def texts() -> list[tuple[int, str]]:
    rng = random.Random(5)
    words = [f"w{n}" for n in range(50)] + ["Éa", "ß", "x\x1cy"]
    base = [" ".join(rng.choices(words, k=200)) for _ in range(12)]
    rows = list(base)
    for text in base[:6]:
        for _ in range(4):
            own = text.split(" ")
            for at in rng.sample(range(200), rng.randrange(4)):
                own[at] = rng.choice(words)
            rows.append(rng.choice([" ", "\n", "\t "]).join(own).upper())
    rows += ["", None, " \n", "one", "One", "one two three", "one two three four", base[0], base[0]]
    order = rng.sample(range(1000), len(rows))
    return list(zip(order, rows))


def test_fingerprint_matches_definition():
    for _, text in texts():
        assert simhash.fingerprint(text or "") == slow_fingerprint(text or "")


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_bit_sliced_pairs_equal_brute_force(distance):
    rng = np.random.default_rng(distance)
    values = rng.integers(0, 1 << 64, 700, dtype=np.uint64)
    for k in range(300):
        flipped = int(values[rng.integers(0, 700)])
        for bit in rng.choice(64, k % 8, replace=False):
            flipped ^= 1 << int(bit)
        values[rng.integers(0, 700)] = flipped
    found = {p for i, j in simhash.near_pairs(values, distance) for p in zip(i.tolist(), j.tolist())}
    assert found == {(i, j) for i in range(700) for j in range(i + 1, 700)
                     if (int(values[i]) ^ int(values[j])).bit_count() <= distance}


@pytest.mark.parametrize("n", [1, 10**6, 10**8, 10**12])
def test_every_near_pair_shares_a_key(n):
    rng = random.Random(n)
    masks = simhash.key_masks(n)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        assert any(a & m == b & m for m in masks)


def test_groups_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts()], SCHEMA)
    found = simhash.near_duplicates(docs)
    assert found.columns == ["doc_id", "fp", "component_id"]
    assert {(r.doc_id, r.component_id) for r in found.collect()} == slow_components(texts())


def test_large_buckets_are_cut_without_losing_links(spark):
    rng = random.Random(1)
    prints, value = [], rng.getrandbits(62)
    for i in range(400):
        value ^= 1 << rng.randrange(20)
        prints.append((i, value))
    distinct = {fp: i for i, fp in reversed(prints)}
    df = spark.createDataFrame([(i, fp) for fp, i in distinct.items()], "id long, fp long")
    from sensorium.llm.components import connected_components
    whole, cut = (connected_components(simhash.fingerprint_links(df, bucket_limit=limit)) for limit in (10**6, 20))
    assert {tuple(r) for r in whole.collect()} == {tuple(r) for r in cut.collect()}


def test_empty_table_repeated_rows_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    odd = spark.createDataFrame([(3, "a b", "", ""), (3, "a b", "", ""), (None, "a b", "", ""), (None, "z", "", "")], SCHEMA)
    rows = sorted(simhash.near_duplicates(odd).collect(), key=str)
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [
        ("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts()], SCHEMA)
    kept = {r.doc_id for r in simhash.keep_one_of_each_group(docs).select(F.col("doc_id")).collect()}
    assert kept == {i for i, c in slow_components(texts()) if i == c}
