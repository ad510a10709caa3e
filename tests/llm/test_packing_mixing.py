"""Packing and mixing on small tables made up for the tests."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerolake.llm import mixing
from aerolake.llm.packing import pack_documents, sum_of_squares
from aerolake.llm.tokens import TokenEncoder

ODD = [None, "", " ", "a  b \n \n c  ", "<|endoftext|> in <|endoftext|>text", "é ß 漢字 𝒳 ½ ٣ it's", "\0\r\n\t x", "word " * 3000, "same", "same"]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_packed_pieces_hold_every_token_once(spark, tokenizer_json):
    texts = ODD + [f"text {i} " * (i % 90) for i in range(300)]
    rows = [(i if i != 9 else 8, t, 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length long")
    got = pack_documents(df, tokenizer_json, capacity=128).collect()
    plain, expected = Tokenizer.from_str(tokenizer_json), []
    for i, t, _ in rows:
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) % 128 or 128
        for k, (a, b) in enumerate(zip([0, *range(first, len(ids), 128)], range(first, len(ids) + 1, 128))):
            expected.append((i, k, a, b - a, ids[a:b].tobytes()))
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)
    places = defaultdict(list)
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for found in places.values():
        found.sort()
        ends = np.cumsum([n for _, n in found])
        assert [o for o, _ in found] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(places) <= 1.03 * sum(r["length"] for r in got) / 128 + 2
    assert pack_documents(df.limit(0), tokenizer_json).count() == 0


def test_sum_of_squares_follows_the_rule():
    """Every step's choice has the least sum of squares among all choices."""
    lengths, capacity = np.random.default_rng(5).integers(1, 21, 400), 20
    bins, offsets = sum_of_squares(lengths, capacity)
    gaps = {}
    squares = lambda g: sum(n * n for n in np.bincount([x for x in g.values() if x], minlength=1).tolist())
    for size, b, offset in zip(lengths.tolist(), bins.tolist(), offsets.tolist()):
        options = [squares(gaps | {k: g - size}) for k, g in gaps.items() if g >= size] + [squares(gaps | {-1: capacity - size})]
        assert offset == capacity - gaps.get(b, capacity)
        gaps[b] = gaps.get(b, capacity) - size
        assert squares(gaps) == min(options)


def test_permutation_visits_every_place_once():
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(mixing.permuted(np.arange(size), size, [9])) == list(range(size))
    assert (mixing.permuted(np.arange(1000), 1000, [1]) != mixing.permuted(np.arange(1000), 1000, [2])).any()


def test_targets_are_shared_by_weight_below_the_cap():
    got = mixing.targets({"b": 100, "a": 1000, None: 900, "é": 0}, (5, 2, 1), 3)
    assert got == pytest.approx({"a": 850, "b": 300, "é": 0, None: 850})
    assert mixing.targets({}, (1,), 3) == {}


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(0, 900)) if i % 50 else None, ["hot", "b", "c", None][int(min(3, rng.exponential(0.9)))], 5) for i in range(3000)]
    rows.append(rows[7])
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    got = mixing.mixture(df).collect()
    assert sorted((r["id"], r["size"]) for r in got) == sorted((i, len((t or "").split())) for i, t, _, _ in rows)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    taken = defaultdict(int)
    for r in got:
        taken[r["target"], r["source_size"]] += r["taken"]
    assert len(taken) == 4 and sum(t for t, _ in taken) == pytest.approx(sum(s for _, s in taken))
    for (target, _), words in taken.items():
        assert words == pytest.approx(target, rel=0.03)
    again = mixing.mixture(df.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    assert mixing.mixture(df.limit(0)).count() == 0


def test_sources_smaller_than_a_block_reach_their_targets(spark):
    sizes = {"big": 60_000} | {f"s{i:02}": (20, 130, 300)[i % 3] for i in range(60)}
    rows = [(i, "w " * n, name) for i, (name, n) in enumerate(sizes.items())]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixture(df).collect()
    small = [r for r in got if r["size"] < 1000]
    assert len(small) == 60 and all(r["target"] == 3 * r["size"] == r["taken"] for r in small)
    parts = mixing.mixed_documents(df, block=1024).groupBy("source").count().collect()
    assert all(r["count"] == 3 for r in parts if r["source"] != "big") and len(parts) == 61


def test_mixed_documents_hold_whole_parts(spark):
    rows = [(i, f" é{i}\n" + "w\t\u00a0x " * (i % 40) + "end ", "ab"[i % 2], 9) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = mixing.mixed_documents(df, block=64).collect()
    parts = defaultdict(list)
    for r in got:
        assert r["text"] in rows[r["doc_id"]][1] and r["source"] == rows[r["doc_id"]][2]
        parts[r["doc_id"]].append(r["text"])
    whole = sum("".join(parts[i][: k + 1]) == rows[i][1] for i in parts for k in range(len(parts[i])))
    assert whole > 150
    words = sum(len(r["text"].split()) for r in got)
    assert words == pytest.approx(sum(len(r[1].split()) for r in rows), rel=0.05)


def test_slots_are_broadcast_only_by_their_real_size(spark):
    df = spark.createDataFrame([(i, "w " * 900, "ab"[i % 2]) for i in range(2000)], "doc_id long, text string, source string")
    measured = mixing.measure(df)
    sources = mixing.plan_sources(measured)
    slots = mixing.draw_slots(measured, sources)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    try:
        placed = mixing.stored(mixing.place_documents(mixing.source_table(measured, sources)), "placed")
        plan = mixing.mixed_pieces(placed, slots)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert slots.count() > 12_000 and "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_encoder_loads_the_tokenizer_only_for_special_tokens(tokenizer_json):
    """A worker that meets none keeps one copy of the vocabulary instead of two."""
    encoder = TokenEncoder(tokenizer_json)
    plain, special = "Some text, 12 words\n", "made up<|endoftext|> text"
    ids = encoder.encode(plain).tolist()
    assert "tokenizer" not in vars(encoder)
    assert ids == encoder.tokenizer.encode(plain, add_special_tokens=False).ids
    assert encoder.encode(special).tolist() == encoder.tokenizer.encode(special, add_special_tokens=False).ids
