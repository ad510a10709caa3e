"""The Jaccard join against all pairs, on small texts made up for the test."""

import random
import re

import pytest

from aerolake.llm.jaccard_join import jaccard_components, plan_bands


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(words, rng, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words


def made_up_texts(seed):
    """Random texts of 1 to 400 words, each with copies at several distances, and odd rows."""
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "One", "one", "ONE two", "a b c", "A  b\nc", "é à ü ö", "É à ü ö"]
    for size in [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 14, 18, 25, 40, 70, 120, 250, 400]:
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        texts += [" ".join(base)] * 2
        texts += [" ".join(edited(base, rng, k)) for k in (1, 1, 2, max(1, size // 60), max(1, size // 50), size // 30, size // 20)]
        texts.append(" ".join(base[: max(1, int(size * 0.86))]))
    near = [f"n{rng.randrange(500)}" for _ in range(60)]
    texts += [" ".join(edited(near, rng, rng.choice((1, 1, 2)))) for _ in range(90)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (2, 50)])
def test_components_equal_all_pairs(spark, width, percent):
    rows = made_up_texts(width)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    got = {r["id"]: (r["n_shingles"], r["component"]) for r in jaccard_components(df, width=width, percent=percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_large_family_is_compared_in_blocks(spark):
    """700 near copies of one text: more than two blocks, some beyond the threshold."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(50)]
    rows = [(i, " ".join(edited(base, rng, 1 if i % 7 else 4))) for i in range(700)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["id"]: (r["n_shingles"], r["component"]) for r in jaccard_components(df, width=4, percent=85).collect()}
    assert got == brute_force(rows, 4, 85)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert jaccard_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f")]
    got = jaccard_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["id"] or 0, r["component"] or 0) for r in got) == [(0, 0), (3, 3), (5, 3), (5, 3)]


def test_bands_cover_every_partner():
    for percent in (50, 80, 85, 95):
        bands = plan_bands(percent)
        assert len(bands) < 64
        for low, high in zip(bands, bands[1:]):
            assert 100 * low.size // percent <= high.size
