"""Stages of the corpus pipeline on documents made up for the tests, with NULL and repeated ids."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long"


def test_mix_takes_rows_with_null_and_repeated_ids(spark):
    texts = [f"only{i} " + "word " * (i % 7) for i in range(400)]
    rows = [(None if i % 4 == 0 else 7 if i % 4 == 1 else i, t, "a", 1) for i, t in enumerate(texts)] + [(7, None, "a", 1)]
    got = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    # With one source, the mix is every word once.
    assert Counter(w for r in got for w in r["text"].split()) == Counter(w for t in texts for w in t.split())
    ids = {t.split()[0]: i for i, t, _, _ in rows if t}
    assert all(ids[w] == r["doc_id"] for r in got for w in r["text"].split() if w != "word")


def test_filters_decide_by_row(spark, tmp_path):
    rng = random.Random(3)
    clean = lambda: " ".join(rng.choice("bcdfgh") + rng.choice("aeiou") + rng.choice("lmnrst") * 2 + rng.choice("aeiou") for _ in range(40))
    toxic, junk = (lambda: clean() + " vilest nastyword" * 3), (lambda: "%% ".join(clean().split()) + "%%")
    rows = [(i, (clean, toxic, junk)[i % 3]()) for i in range(600)]
    labels = [(i, int(i % 3 != 2), int(i % 3 == 1)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    same, kept = clean(), [clean(), clean()]
    odd = [(None, toxic()), (None, junk()), (700, toxic()), (700, kept[0]), (701, junk()), (701, kept[1]), *[(702, same)] * 3, *[(None, same)] * 3]
    docs = spark.createDataFrame([(i, t, "a", len(t)) for i, t in rows + odd], SCHEMA)
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_junk, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, str(tmp_path))
    assert docs.columns == ["doc_id", "text", "source", "n_chars"]
    got = [r["text"] for r in docs.collect()]
    assert sorted(got) == sorted([t for i, t in rows if i % 3 == 0] + kept + [same])
