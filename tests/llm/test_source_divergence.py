"""Source divergence against a plain computation, on small tables made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np

from aerolake.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, min_docs=3, top=200):
    """``(lang, source, part, item, value, rank)`` by dense counts over all kept terms."""
    docs, counts, groups = Counter(), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        groups[lang].add(source)
        docs.update((lang, t) for t in set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang, sources in groups.items():
        kept = [t for (of, t), n in docs.items() if of == lang and n >= min_docs]

        def shares(chosen):
            n = {t: sum(counts[lang, s][t] for s in chosen) for t in kept}
            whole = sum(n.values()) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // whole for t in kept}

        def ranked(part, source, found, most):
            order = sorted(found.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:most]
            out.update((lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(order))

        whole, per = shares(sources), {s: shares([s]) for s in sources}
        for s, p in per.items():
            ranked("pair", s, {o: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for o, q in per.items() if o != s}, None)
            ranked("term", s, {t: (p[t] - whole[t]) ** 2 // whole[t] for t in kept if counts[lang, s][t] and p[t] > whole[t]}, top)
    return out


def test_equals_the_plain_computation(spark):
    rng = np.random.default_rng(4)
    words = ["The", "the", "é", "É", "漢字", "don't", "a1b", "x_y", " ", "𝒳", *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(8) for j in range(20))]
    rows = []
    for k in range(500):
        take = rng.zipf(1.4, int(rng.integers(0, 60))) - 1
        rows.append((" ".join(words[int(t)] for t in take if t < len(words)), ["en", "de", None][k % 3], ["hot", "hot", "b", "c", "é", None][int(rng.integers(0, 6))], 1))
    rows += [(None, "en", "silent", 1), ("", "xx", "one", 1), ("12 !?", "xx", "two", 1), ("rare word here", "yy", "one", 1), (rows[3])]
    df = spark.createDataFrame(rows, "text string, lang string, source string, term long")
    got = sd.source_divergence(df, top=20).collect()
    assert {tuple(r) for r in got} == plain_divergence([r[:3] for r in rows], top=20)
    assert len(got) == len({tuple(r) for r in got})
    assert sd.source_divergence(df.limit(0)).count() == 0


def test_shares_are_exact_for_counts_beyond_doubles():
    counts = np.array([0, 7, 10**13 + 1])
    assert sd.shares(counts, np.int64(3 * 10**13)).tolist() == [1 + 10**9 * (int(c) + 1) // (3 * 10**13) for c in counts]
