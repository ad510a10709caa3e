"""Fixity audits of small replicas made up and damaged for the test."""

import hashlib

from aerolake.llm import fixity


def test_record_layout_and_hashes(spark):
    rows = [(3, "http://a/ü", "<p>é</p>"), (1, None, None), (1001, "u", "x" * 100_000), (None, "n", "b"), (1, None, None)]
    got = fixity.record_hashes(spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, file int")).collect()
    expected, ends = [], {}
    for i, url, html in sorted(rows, key=lambda r: r[0] or -1):
        body = (html or "").encode()
        record = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: {url or ''}\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
        file = -1 if i is None else i // 1000
        expected.append((file, ends.get(file, 0), len(record), i, hashlib.sha256(record).hexdigest()))
        ends[file] = ends.get(file, 0) + len(record)
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_audit_finds_exactly_the_damage(spark):
    schema = "file long, offset long, hash string"
    records = {(f, k * 7001): f"{f}-{k}" for f in range(6) for k in range(0 if f == 5 else 3000 if f == 1 else 40)}
    replica = dict(records)
    damage = {(0, 0): "changed", (1, 7001 * 2999): "changed", (1, 7001 * 1500): "missing", (2, 5): "extra", (4, 10**9): "extra"}
    for key, status in damage.items():
        if status == "missing":
            del replica[key]
        else:
            replica[key] = "bad"
    tables = [spark.createDataFrame([(*k, h) for k, h in r.items()], schema) for r in (records, replica)]
    assert {(r["file"], r["offset"]): r["status"] for r in fixity.audit_replicas(*tables).collect()} == damage
    assert fixity.audit_replicas(tables[0], tables[0]).count() == 0
    empty = tables[0].limit(0)
    assert fixity.audit_replicas(empty, empty).count() == 0
    assert fixity.audit_replicas(tables[0], empty).count() == len(records)
