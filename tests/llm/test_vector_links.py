"""The vector index against all pairs, on random vectors made up for the test."""

import numpy as np
import pyarrow as pa
import pytest

from aerolake.llm import vector_links


def brute_force(rows, threshold):
    ids = [r[0] for r in rows]
    usable = [r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1]) for r in rows]
    links, root = np.zeros(len(rows), int), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, v, label) in enumerate(rows):
        for j in range(i):
            w = rows[j][1]
            if usable[i] and usable[j] and label == rows[j][2] and len(v) == len(w):
                x, y = np.array(v) / np.abs(v).max(), np.array(w) / np.abs(w).max()
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                    links[[i, j]] += 1
                    a, b = sorted((find(i), find(j)), key=lambda k: ids[k])
                    root[b] = a
    return sorted((ids[i], int(links[i]), ids[find(i)]) for i in range(len(rows)))


def made_up_vectors():
    rng = np.random.default_rng(4)
    rows = [None, [], [0.0] * 32, [1.0, None], [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0], [1e200] * 32, [1e-200] * 32]
    for size in (1, 2, 5, 300):
        for _ in range(300 // size):
            center = rng.normal(size=32)
            rows += [(center + rng.normal(size=32) * 0.09).tolist() for _ in range(size)]
    rows += rows[40:60] * 2
    order = rng.permutation(len(rows)).tolist()
    return [(i, rows[k], None if k % 97 == 96 else k % 2 if k > 500 else 1) for i, k in enumerate(order)]


@pytest.mark.parametrize("block", [1024, 100])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rows = made_up_vectors()
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, id string")
    got = sorted(tuple(r) for r in vector_links.linked_vectors(df).collect())
    exp = brute_force(rows, 0.98)
    assert all(g[1] <= e[1] for g, e in zip(got, exp))
    found, there = sum(g[1] for g in got), sum(e[1] for e in exp)
    assert there > 10_000 and found >= 0.99 * there, (found, there)
    assert [(g[0], g[2]) for g in got] == [(e[0], e[2]) for e in exp]


def test_a_third_of_all_vectors_in_one_group(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(21_000, 64))
    x[::3] = x[0] + rng.normal(size=(7000, 64)) * 0.13 * np.linalg.norm(x[0]) / 8
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x), "label": np.ones(len(x), int)}))
    got = {r["id"]: r["n_links"] for r in vector_links.linked_vectors(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    there = np.concatenate([(part @ unit.T >= 0.98).sum(axis=1) - 1 for part in np.split(unit, 21)])
    found = np.array([got[i] for i in range(len(x))])
    assert (found <= there).all() and there.sum() > 10_000_000
    assert found.sum() >= 0.99 * there.sum(), found.sum() / there.sum()


def test_empty_table(spark):
    assert vector_links.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
