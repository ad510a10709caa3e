"""Tables in buckets: merges that stop half-way, made up for the test."""

import pytest

from aerolake.sources import buckets
from aerolake.streaming import jobs as streams


def test_a_write_that_stops_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    rows = lambda *r: spark.createDataFrame(list(r), "name string, _bucket int")
    stored = lambda: sorted(r["name"] for r in buckets.read_buckets(spark, path).select("name").collect())
    assert buckets.read_buckets(spark, path) is None
    buckets.replace_buckets(rows(("a", 0), ("b", 3)), path)
    buckets.replace_buckets(rows(("c", 3), ("d", 5)), path)
    assert stored() == ["a", "c", "d"]
    with monkeypatch.context() as m:
        m.setattr(buckets, "_switch", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            buckets.replace_buckets(rows(("lost", 0), ("lost", 3), ("lost", 7)), path)
    assert stored() == ["a", "c", "d"]
    buckets.replace_buckets(rows(("e", 3)), path)
    buckets.replace_buckets(rows().limit(0), path)
    assert stored() == ["a", "d", "e"]


def test_merge_repeated_after_a_stop(spark, tmp_path, monkeypatch):
    """Rows stored by earlier batches outlive a stop while their bucket is written."""
    path = str(tmp_path / "t")
    batch = lambda *names: spark.createDataFrame([(n, 0, k, 0) for k, n in enumerate(names)], "name string, partition int, offset long, pos int")
    names = [f"n{i}" for i in range(200)]
    streams.merge_first(spark, path, batch(*names))
    with monkeypatch.context() as m:
        m.setattr(buckets, "_switch", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            streams.merge_first(spark, path, batch("new", *names[50:60]))
    streams.merge_first(spark, path, batch("new", *names[50:60]))
    assert sorted(r["name"] for r in buckets.read_buckets(spark, path).collect()) == sorted([*names, "new"])
