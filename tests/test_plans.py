"""Physical plans of the GOLD joins: an equi-join, no all-pairs join, no Python."""

import contextlib
import io
import tempfile

import pytest

from aerolake.plans import layers
from aerolake.plans.refresh import refresh
from aerolake.sources.store import Store
from aerolake.sources.topics import TopicSource


@pytest.fixture(scope="module")
def store(spark, data_dir):
    s = Store(tempfile.mkdtemp(prefix="aerolake-plans-"))
    refresh(spark, TopicSource("parquet", f"{data_dir}/sf0.001"), s, gold=[])
    return s


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["airport_obstacles", "airport_airspaces"])
def test_gold_plan_is_an_equi_join(spark, store, name):
    airports = store.read("airports_processed")
    other = store.read("obstacles_processed" if name == "airport_obstacles" else "airspaces_processed")
    df = getattr(layers, name)(airports, other)
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_gold_scan_is_pruned_and_filtered(spark, store):
    df = layers.airport_obstacles(store.read("airports_processed"), store.read("obstacles_processed"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]" in plan
    assert "elevation" not in plan.split("ReadSchema:")[1].split("\n")[0]
