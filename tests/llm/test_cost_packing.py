"""Cost-balanced packing on small tables made up for the tests."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerolake.llm import cost_packing, jobs

ODD = [None, "", " ", "A  b \n \n c's  ", "<|endoftext|>in <|endoftext|>", "é é ́x ß İ Ω ς 漢字 𝒳 ½ ٣", "\0\r\n\t x\x1cy\x85z w", "word " * 3000, "unbroken" * 900, "same", "same"]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def check_places(rows, capacity):
    """Sequences have no gaps and are full or as long as a power of two; returns their lengths."""
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    lengths = []
    for found in places.values():
        found.sort()
        ends = np.cumsum([n for _, n in found]).tolist()
        assert [o for o, _ in found] == [0, *ends[:-1]] and ends[-1] <= capacity
        lengths.append(ends[-1])
    assert all(n & (n - 1) == 0 for n in lengths)
    return lengths


def test_every_token_lies_in_one_piece(spark, tokenizer_json, monkeypatch):
    monkeypatch.setattr(cost_packing, "GROUP_BYTES", 20_000)
    rows = [(i if i % 40 else None, t, 1) for i, t in enumerate(ODD + [f"Text {i} of words " * (i % 90) for i in range(300)])]
    df = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, length long")
    got = cost_packing.pack_by_cost(df, tokenizer_json, capacity=256).collect()
    check_places(got, 256)
    plain, expected = Tokenizer.from_str(tokenizer_json), []
    for i, t, _ in rows + rows[-1:]:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 1]
        expected.append((i or -1, ids))
    pieces = defaultdict(list)
    for r in got:
        if r["id"] is not None:
            pieces[r["id"]].append((r["start"], r["length"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
    for i, ids in expected[:-2]:
        if i != -1:
            mine = sorted(pieces[i])
            assert [t for p in mine for t in p[2]] == ids and {p[3] for p in mine} == {len(ids)}
            assert [p[0] for p in mine] == [0, *np.cumsum([p[1] for p in mine])[:-1]]
    assert sum(r["length"] for r in got) == sum(len(ids) for _, ids in expected)
    assert cost_packing.pack_by_cost(df.limit(0), tokenizer_json).count() == 0


def test_costs_are_balanced_and_few_documents_cut():
    """Costs differ less, and fewer documents are cut, than when documents fill one sequence after another."""
    lengths = np.random.default_rng(1).lognormal(5.5, 1.1, 6000).astype(int).clip(1, 1024)
    pieces = cost_packing.balance(lengths, 2048)
    assert sum(p[2] for p in pieces) == lengths.sum() and len(pieces) - len(lengths) < 0.75 * lengths.sum() / 2048
    spent = defaultdict(int)
    for _, _, size, sequence, _ in pieces:
        spent[sequence] += size * size
    in_order, ends = defaultdict(int), np.cumsum(lengths)
    for end, size in zip(ends.tolist(), lengths.tolist()):
        in_order[end // 2048] += size * size
    assert np.std(list(spent.values())) < 0.5 * np.std(list(in_order.values()))


def test_each_document_takes_the_cheapest_sequence_with_room():
    lengths = np.array([900, 700, 500, 400, 300, 200, 72])
    pieces = cost_packing.balance(lengths, 1024)
    room, spent = cost_packing.capacities(int(lengths.sum()), 1024).tolist(), defaultdict(int)
    assert room == [1024, 1024, 1024]
    for document, first, size, at, _ in pieces:
        fits = [k for k in range(3) if room[k] >= lengths[document] - first]
        if fits:
            assert size == lengths[document] - first and spent[at] == min(spent[k] for k in fits)
        room[at] -= size
        spent[at] += cost_packing.cost(size)
    assert room == [0, 0, 0]


def test_query_reports_checksums_of_all_documents(spark, data_dir, tokenizer_json):
    got = jobs.balanced_sequences(spark, f"{data_dir}/sf0.001").collect()
    check_places(got, 2048)
    plain, pieces = Tokenizer.from_str(tokenizer_json), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append(r)
    for doc in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect():
        ids = np.array([*plain.encode(doc["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        mine = sorted(pieces.pop(doc["doc_id"]), key=lambda r: r["start"])
        assert sum(r["length"] for r in mine) == len(ids) == mine[0]["doc_tokens"]
        assert all(zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in mine)
    assert not pieces


def test_words_of_letters_digits_and_signs_skip_the_tokenizer(tokenizer_json):
    """Made-up words get the ids of the tokenizer's own rules, which only the last three need."""
    words = ["Straße,", "don't", "'S'LL", "..'s", "1'd2", "a8F3-b2", "ÉCOLE", "été1", "ſs", "x×y", "naïve’s", "<|endoftext|>a"]
    encoder, seen = cost_packing.WordEncoder(tokenizer_json), []
    rules = encoder.tokenizer

    class Watched:
        def encode(self, text, **options):
            seen.append(text)
            return rules.encode(text, **options)

    encoder.tokenizer = Watched()
    for word in words:
        assert np.frombuffer(encoder.encode(word), dtype="<u4").tolist() == rules.encode(word, add_special_tokens=False).ids
    assert seen == words[-3:]
