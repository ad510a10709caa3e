"""Python processes give back what their tasks have freed, and small tables need none."""

import sys
from pathlib import Path

import numpy as np
import pytest

from aerolake.llm.labelled import numbered
from aerolake.llm.memory import releasing


def resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_freed_memory_goes_back_to_the_system():
    kept = []

    def run(batches):
        for size in batches:
            # Arrays too small for pages of their own, with one kept at the end of the heap.
            arrays = [np.ones(size) for _ in range(4000)]
            kept.append(arrays[-1])
            yield len(arrays)

    before = resident_mb()
    assert list(releasing(run)([8000, 8000])) == [4000, 4000]
    assert resident_mb() - before < 60


def test_rows_are_numbered_without_python_workers(spark, tmp_path):
    spark.range(100).repartition(3).write.parquet(f"{tmp_path}/ids")
    found = numbered(spark.read.parquet(f"{tmp_path}/ids"))
    assert "ExistingRDD" not in found._jdf.queryExecution().toString()
    assert len({r["row"] for r in found.collect()}) == 100
