"""Quality grades and toxicity on small texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from aerolake.llm import toxicity
from aerolake.llm.quality_model import score_grades, train_grades
from aerolake.llm.toxicity import ExampleIndex, score_toxicity


def sentence(rng, n, extra=()):
    words = [rng.choice("abcdefgh") + rng.choice("klmnop") * 2 + rng.choice("rstuv") + rng.choice(["", "a", "ing"]) for _ in range(n)]
    for w in extra:
        words.insert(rng.randrange(len(words) + 1), w)
    return " ".join(words)


def test_grades_of_held_out_texts(spark):
    rng = random.Random(1)
    make = [lambda: " ".join(w + "%%" for w in sentence(rng, 30).split()), lambda: sentence(rng, 30, ["zzz"] * 3), lambda: sentence(rng, rng.randrange(5, 60))]
    rows = [(i, make[i % 3](), i % 3) for i in range(900)]
    schema = "doc_id long, text string, grade int"
    rated = spark.createDataFrame([*rows[:600], (2000, None, 2), (2001, "x", None)], schema)
    model = train_grades(rated.drop("grade"), rated.select("doc_id", "grade"))
    odd = [(900, None, 0), (901, "", 0), (902, "word " * 100_000, 0), (0, rows[0][1], 0)]
    got = score_grades(spark.createDataFrame([*rows[600:], *odd], schema).withColumnRenamed("grade", "tails"), model).collect()
    assert len(got) == 304 and all(0 <= r["tails"][1] <= r["tails"][0] <= 1 for r in got)
    right = sum(sum(t >= 0.5 for t in r["tails"]) == rows[r["id"]][2] for r in got[:300])
    assert right >= 285, right
    empty = spark.createDataFrame([], schema)
    assert score_grades(empty, train_grades(empty, empty)).count() == 0


def test_grades_keep_their_numbers_where_one_is_absent(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, 30, ["zzz"] * (3 * (i % 2))), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, low int")
    for low, high in ((1, 2), (0, 2), (2, 2)):
        ratings = docs.selectExpr("doc_id", f"if(low = 1, {low}, {high}) AS grade")
        for r in score_grades(docs, train_grades(docs, ratings)).collect():
            grade = low if rows[r["id"]][2] else high
            assert [t >= 0.5 for t in r["tails"]] == [grade >= 1, grade >= 2]
            assert low == 0 or r["tails"][0] > 0.999


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    bad = ["nastyword", "nastier,", "Vilest", "vile", "horridly"]
    rows = [(i, sentence(rng, rng.randrange(3, 200), rng.choices(bad, k=rng.randrange(1, 4)) if i % 5 == 0 else ()), int(i % 5 == 0)) for i in range(1500)]
    schema = "doc_id long, text string, toxic int"
    labels = spark.createDataFrame([*[(r[0], r[2]) for r in rows[:1000]], (1500, 1), (1501, None), (9999, 1)], "doc_id long, toxic int")
    odd = [(1500, None, 0), (1501, "", 0), (1502, "clean " * 100_000 + "vile", 1), (0, rows[0][1], 1)]
    docs = spark.createDataFrame([*rows, *odd], schema).withColumnRenamed("toxic", "score")
    got = [r for r in score_toxicity(docs, labels).collect() if r["id"] >= 1000 or r["id"] == 0]
    truth = {r[0]: r[2] for r in [*rows, *odd]}
    assert len(got) == 505 and all(0 <= r["score"] <= 1 for r in got)
    assert sum((r["score"] >= 0.5) == truth[r["id"]] for r in got) >= 503
    assert np.mean([(r["score"] - truth[r["id"]]) ** 2 for r in got]) < 0.01
    empty = spark.createDataFrame([], schema)
    assert score_toxicity(empty, empty).count() == 0
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_copy_of_a_toxic_example_with_rare_words_is_found(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 60, ["vilest"] * 2 if i % 5 == 0 else ()), int(i % 5 == 0)) for i in range(1000)]
    rare = [(1000 + i, sentence(rng, 60, [f"slur{i}x", f"{i}insult"]), 1) for i in range(5)]
    docs = spark.createDataFrame([*rows, *rare, *[(i + 1000, t, y) for i, t, y in rare]], "doc_id long, text string, toxic int")
    got = {r["id"]: r for r in score_toxicity(docs, docs.where("doc_id < 1005").select("doc_id", "toxic")).collect()}
    for i, text, _ in rare:
        assert got[i + 1000]["score"] >= 0.5 and got[i + 1000]["nearest_text"] == text[:80]
    assert sum((got[i]["score"] >= 0.5) == y for i, _, y in rows) >= 995


def test_block_index_finds_the_nearest_examples(monkeypatch):
    """Equal to a full comparison with random vectors, whatever the block size."""
    rng = np.random.default_rng(3)
    draw = lambda: (np.sort(rng.choice(40, rng.integers(1, 9), replace=False)), None)
    vectors = [(s, rng.integers(1, 5, len(s))) for s, _ in (draw() for _ in range(300))]
    for block, common in ((1, 10), (7, 0), (7, 10), (64, 30), (500, 1000)):
        monkeypatch.setattr(toxicity, "BLOCK", block)
        monkeypatch.setattr(toxicity, "COMMON", common)
        index = ExampleIndex(vectors, rng.integers(0, 2, 300), rng.random(40) + 0.5, 0.3)
        dense = np.zeros((300, 40))
        for row, i in enumerate(index.order):
            stems, weights = index.unit(*vectors[i])
            dense[row, stems] = weights
        units = [index.unit(s, np.ones(len(s))) for s, _ in (draw() for _ in range(50))]
        for (stems, weights), (places, cosines) in zip(units, index.nearest(units), strict=True):
            full = np.sort(dense[:, stems] @ weights)[::-1][: toxicity.NEIGHBOURS]
            np.testing.assert_allclose(cosines, full[full > 0], atol=1e-9)
            np.testing.assert_allclose(dense[places][:, stems] @ weights, cosines, atol=1e-9)
