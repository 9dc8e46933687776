"""The sketch-based jobs stay within their allowed error of exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import subledger
from ledgerflow.sources import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return Tables(spark, path)


def within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_items_per_period_estimate(t):
    e = subledger.live_entries(t["subledger_entries"])
    exact = {(r[0], r[1]): (r[2], r[3]) for r in e.groupBy("book_code", "period_code").agg(
        F.countDistinct("sxrevitemid"), F.count(F.lit(1))).collect()}
    got = {(r["book_code"], r["period_code"]): (r["items"], r["entries"])
           for r in subledger.approx_items_per_period(t).collect()}
    assert got.keys() == exact.keys()
    for k, (est, n) in got.items():
        assert within(est, exact[k][0]) and n == exact[k][1], k
