"""Links, counts and groups against all pairs."""

import numpy as np
import pytest

from sensorium.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, part string"


def rows():
    rng = np.random.default_rng(8)
    out = []
    for label in (0, 1, 2):
        base = rng.normal(size=(60, 48)) * np.linspace(2, 0.1, 48)
        near = [base[rng.integers(0, 60)] + rng.normal(size=48) * rng.uniform(0, 0.5) for _ in range(140)]
        out += [(v.astype(np.float32).tolist(), label) for v in [*base, *near, base[0], base[0], 3 * base[0]]]
    out += [([1.0, 2.0], 0), ([2.0, 4.0], 0), (None, 0), ([], 0), ([0.0] * 48, 0), ([0.0] * 48, 0), ([float("nan")] * 48, 1),
            ([float("inf")] + [1.0] * 47, 1), ([None] + [1.0] * 47, 1), (out[0][0], None), (out[0][0], None)]
    ids = rng.permutation(5000)[:len(out)].tolist()
    return [(i, v, label, "x") for i, (v, label) in zip(ids, out)]


def slow(data):
    links = {i: set() for i, *_ in data}
    usable = [(i, np.array(v, float), label) for i, v, label, _ in data
              if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    for i, a, x in usable:
        for j, b, y in usable:
            if i != j and x == y and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93:
                links[i].add(j)
    component = {}
    for i in sorted(links):
        stack = [] if i in component else [i]
        while stack:
            at = stack.pop()
            if at not in component:
                component[at] = i
                stack += links[at]
    return {(i, len(links[i]), component[i], component[i] == i) for i in links}


@pytest.mark.parametrize("part_rows", [10_000, 40])
def test_equals_all_pairs(spark, part_rows):
    data = rows()
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(data, SCHEMA), part_rows=part_rows)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(data)
    assert set(result) == slow(data)


def test_empty_table_null_id_and_repeated_rows(spark):
    odd = spark.createDataFrame([(4, [1.0, 0.0], 1, ""), (4, [1.0, 0.0], 1, ""), (None, [1.0, 0.0], 1, "")], SCHEMA)
    assert embedding_dedup.near_duplicate_vectors(odd.limit(0)).count() == 0
    assert sorted(map(str, map(tuple, embedding_dedup.near_duplicate_vectors(odd).collect()))) == [
        "(4, 1, 4, True)", "(4, 1, 4, True)", "(None, 0, None, True)"]
