"""URL verdicts, chat examples and multiset hashes against plain Python; all rows are made up for the tests."""

import re

from pyspark.sql import functions as F

from aerolake.llm import chat_format, multiset_hash, url_filter


def verdict(url, rules, default):
    m = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[2]), m[3]) if m else ("", "")
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if h is not None and host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else default


def test_url_verdicts_equal_a_scan_of_all_rules(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x", "allow"), ("b.com", "", "block"), ("b.com", "", "allow"), (None, "/", "block"), ("é.net", "/ü", "block")]
    rules += [(f"h{i}.example", f"/p{i % 7}", "block") for i in range(500)]
    urls = [None, "", "a.org/x/", "http://a.org", "http://A.ORG/x/1", "http://a.org/x?y=/x/", "http://www.a.org/X/", "http://aa.org/x/", "http://b.com#f", "x://s.b.com/?q", "http://a.org:80/x/", "http://É.net/ü", "http://é.net/üx", "http:///x", "http://a.org/\nx", "http://a.org/x/1", "http://a.org/x/1"]
    urls += [f"https://www.h{i}.example/p{j}/q" for i in range(0, 600, 37) for j in range(7)]
    table = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r["id"]: tuple(r)[2:] for r in url_filter.url_verdicts(table, listed).collect()}
    assert got == {i: verdict(u, rules, "allow") for i, u in enumerate(urls)}
    assert {r["verdict"] for r in url_filter.url_verdicts(table, listed.limit(0), default="block").collect()} == {"block"}
    assert url_filter.url_verdicts(table.limit(0), listed).count() == 0


ODD_TEXTS = ["", "plain", "\\", "\\\\### x: </turn>\n", "<\\/turn>", "#### a", "### assistant: no</turn>", "</turn></turn>\n\n", "é\u2028\0 ü", "a" * 100_000, None]


def test_chat_examples_round_trip(spark):
    rows = [(c, t, ("user", "assistant", "we: i\\rd/#</turn>", None)[(c + t) % 4], ODD_TEXTS[(3 * c + t) % len(ODD_TEXTS)]) for c in range(12) for t in range(c)]
    rows += [(None, 0, "assistant", "x"), (50, None, "user", "no turn"), (50, 1, "assistant", "same"), (50, 1, "assistant", "same")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, example string")
    examples = chat_format.chat_examples(table)
    read = examples.select("*", chat_format.read_turns(F.col("text")).alias("turns"), chat_format.read_loss(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("loss")).collect()
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))]
        mine = sorted((r for r in read if r["conversation"] == conv), key=lambda r: r["example"])
        ends = [k for k, t in enumerate(turns) if t[0] == "assistant" or k == len(turns) - 1]
        assert [[tuple(t) for t in r["turns"]] for r in mine] == [turns[: k + 1] for k in ends]
        assert [r["loss"] for r in mine] == [turns[k][1] if turns[k][0] == "assistant" else "" for k in ends]
    assert chat_format.chat_examples(table.limit(0)).count() == 0


def test_multiset_hash_updates_and_likeness(spark):
    lines = [f"Clause {i}, and number {i * i}. More {i}!" for i in range(60)]
    texts = ["\n".join(lines), "\n\n".join(reversed(lines)), "\n".join(lines[:30]), "\n".join(lines[30:]), "\n".join([*lines, lines[0]]), "", None, "\n", lines[0] + "\n" + "x" * 200_000]
    df = spark.createDataFrame([tuple(texts)], ", ".join(f"t{i} string" for i in range(len(texts))))
    df = df.select(*[multiset_hash.multiset_vector(F.col(f"t{i}")).alias(f"v{i}") for i in range(len(texts))])
    v = lambda i: F.col(f"v{i}")
    row = df.select(
        *[multiset_hash.fingerprint(v(i)).alias(f"f{i}") for i in range(len(texts))],
        multiset_hash.fingerprint(multiset_hash.insert(v(2), v(3))).alias("joined"),
        multiset_hash.fingerprint(multiset_hash.delete(v(0), v(3))).alias("cut"),
        multiset_hash.likeness(v(0), v(1)).alias("same"),
        multiset_hash.likeness(v(0), v(2)).alias("half"),
        multiset_hash.likeness(v(2), v(3)).alias("apart"),
        multiset_hash.likeness(v(5), v(2)).alias("empty"),
    ).first()
    assert row["f0"] == row["f1"] == row["joined"] and row["f2"] == row["cut"]
    assert row["f0"] != row["f4"] and row["f5"] == row["f6"] == row["f7"] and set(row["f5"]) == {"0"}
    assert len(row["f0"]) == 8 * 8 + 65 * 6
    assert row["same"] == 1 and 0.4 < row["half"] < 0.95 and row["apart"] < 0.4 and row["empty"] == 0
