"""Intermediate tables go when they are no longer needed; results stay readable."""

import os
import subprocess
import sys
import tempfile

import pytest

from ledgerflow.operators import graph
from ledgerflow.operators.graph import components, saved, working_tables


@pytest.fixture
def folders(tmp_path, monkeypatch):
    """A folder of their own for the tables; returns a function that names those in it."""
    monkeypatch.setattr(graph, "checkpoint_root", lambda spark: str(tmp_path))
    return lambda: sorted(p.name.split("-")[0] for p in tmp_path.iterdir())


def test_only_kept_tables_outlive_their_block(spark, folders):
    outside = saved(spark.range(1), "outside")
    with working_tables() as keep:
        with working_tables() as keep_inner:
            saved(spark.range(2), "work")
            inner = keep_inner(saved(spark.range(3), "inner"))
        assert folders() == ["inner", "outside"]
        result = keep(saved(inner.union(inner), "result"))
    assert folders() == ["outside", "result"]
    assert (outside.count(), result.count()) == (1, 6)


def test_tables_go_after_a_failure_too(spark, folders):
    with pytest.raises(ZeroDivisionError), working_tables():
        saved(spark.range(2), "work")
        1 / 0
    assert folders() == []


def test_components_leave_only_their_labels(spark, folders):
    chain = spark.range(40).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(90, 95)], "a long, b long"))
    found = {r["node"]: r["label"] for r in components(chain).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90}
    assert folders() == ["labels"]


def test_checkpoint_folder_without_any_setting():
    """A local run with no configuration gets one folder and keeps it."""
    code = ("from ledgerflow.session import build_session, checkpoint_root\n"
            "spark = build_session('local[1]')\n"
            "first = checkpoint_root(spark)\n"
            "assert first == checkpoint_root(spark) and 'ledgerflow-ckpt-' in first, first\n")
    subprocess.run([sys.executable, "-c", code], check=True, env=os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="no-settings-")})
