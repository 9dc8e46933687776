"""Nearest neighbours and URL verdicts against plain Python versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.neighbours import Forest, nearest
from ledgerflow.llm.url_filter import build_filter, judge_urls, places

SCHEMA = "vec_id long, embedding array<float>, block string"


def test_most_true_neighbours_are_found(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((3000, 32)).astype(np.float32)
    vectors = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)], SCHEMA)
    got = nearest(vectors, F.col("vec_id") % 50 == 0, forest=Forest(block=1000)).collect()
    found, wide = {(r.query_id, r.vec_id): r.score for r in got}, points.astype(float)
    hits = 0
    for q in range(0, 3000, 50):
        distance = np.sqrt(((wide - wide[q]) ** 2).sum(1))
        distance[q] = np.inf
        hits += sum((q, int(i)) in found for i in np.argsort(distance)[:10])
    assert len(got) == 600 and hits >= 0.9 * 600
    assert all(abs(s - np.sqrt(((wide[q] - wide[v]) ** 2).sum())) < 1e-12 for (q, v), s in found.items())


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0], "x") for i in range(15)] + [(20, [0.0, 0.0], ""), (21, None, ""), (22, [1.0, None], ""),
            (23, [float("nan"), 1.0], ""), (24, [float("inf"), 1.0], ""), (25, [], ""), (26, [1.0], ""), (None, [1.0, 0.0], ""), (3, [1.0, 0.0], "y")]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") >= 14, k=10)
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got.orderBy("rank").collect()] == [(14, i + 1, i, 0.0) for i in range(10)]
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/es/x", "allow"), ("com", "/de/", "block"),
         ("com", "/de/", "allow"), (None, "/", "block")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.Example.org/es/1?q#f", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("http://a.example.org/es/xy", "a.example.org", "/es/xy", "a.example.org/es/x", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://org", "org", "", None, "allow"),
    ("ftp://x.com/de/?u=http://y.org/", "x.com", "/de/", "com/de/", "block"),
    ("http://x.com?/de/", "x.com", "", None, "allow"),
    ("x.com/de/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("http://" + "a." * 500 + "com/de/" + "p" * 5000, "a." * 500 + "com", "/de/" + "p" * 5000, "com/de/", "block"),
])
def test_longest_rule_wins(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "x")], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules, ["page_id"]).select("row.page_id", "host", "path", "rule", "verdict").collect()] == \
        [(1, host, path, rule, verdict)] * 2


def test_filter_passes_every_key_and_few_others(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    table = build_filter(keys)

    def passed(frame):
        block, words = places(frame.toPandas()["key"].to_numpy(np.int64), len(table))
        return ((table[block] & words) == words).all(1).mean()

    assert passed(keys) == 1
    assert passed(spark.range(50_000, 90_000).select(F.xxhash64("id").alias("key"))) < 0.01
