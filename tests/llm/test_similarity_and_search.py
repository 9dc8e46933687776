"""Similar texts, hard negatives and word search against versions that compare everything with everything."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import SCHEMA, documents, frame

from ledgerflow.llm import hard_negatives, lexical_search, minhash


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set()


def edited_documents():
    """Documents with copies that differ in a few words, chains of them, and a passage that many share."""
    rng, rows = np.random.default_rng(3), documents(80)
    base = [f"w{i}" for i in range(120)]
    for i in range(60):
        words = list(base)
        for at in rng.integers(0, 120, 1 + i % 4):
            words[at] = f"x{i}"
        rows.append((1000 + i, " ".join(words), "en", "a"))
    passage = " ".join(f"p{i}" for i in range(40))
    rows += [(2000 + i, f"{passage} {' '.join(f'q{i}.{j}' for j in range(i))}", "en", "b") for i in range(60)]
    return rows + [(3000, "One two", "en", "a"), (3001, "one TWO", "en", "a"), (3002, "one", "en", "a"), (3003, "two one", "en", "a")]


@pytest.mark.parametrize("width", [4, 5])
def test_similar_texts_match_all_pairs(spark, width, monkeypatch):
    monkeypatch.setattr(minhash, "CELLS", 1 << 12)  # few cells, so that some are crowded
    rows = edited_documents()
    sets = [shingles(r[1], width) for r in rows]
    group = list(range(len(rows)))
    similar = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= 80 * len(a | b) > 0] for a in sets]
    for _ in rows:
        group = [min((group[j] for j in near), default=g) for near, g in zip(similar, group)]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = minhash.similar_texts(frame(spark, rows), width).select("row.doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == Counter((r[0], len(s), ids[g]) for r, s, g in zip(rows, sets, group))


def test_similar_texts_of_empty_table(spark):
    assert minhash.similar_texts(frame(spark, [])).collect() == []


def vectors(odd=True):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + 0.4 * rng.standard_normal(8)).tolist(), int(i % 5)) for i in range(600)]
    rows += [(600 + i, rows[7][1], i % 3) for i in range(40)]
    if odd:
        rows += [rows[20], (700, None, 1), (701, [1.0] * 8, None), (702, [None] * 8, 1), (703, [float("nan")] * 8, 1),
                 (704, [float("inf")] * 8, 1), (None, [1.0] * 8, 1), (710, [1.0, 2.0], 1), (711, [1.0, 2.0], 2), (720, [0.0] * 8, 9)]
    return rows


def expected_negatives(rows, anchors):
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in (r for r in usable if r[0] % anchors == 0):
        scored = sorted((-sum(x * y for x, y in zip(a[2], r[2])), r[0], r[1]) for r in usable if r[0] != a[0] and len(r[2]) == len(a[2]))
        for p, positive, _ in [s for s in scored if s[2] == a[1]][:5]:
            fits = [s for s in scored if s[2] != a[1] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(a[0], positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fits)]
    return out


@pytest.mark.parametrize("split", [hard_negatives.Split(), hard_negatives.Split(points=4, leaf=10, block=200, queries=30)])
def test_hard_negatives_match_all_pairs(spark, split):
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("query", F.lit("x"))
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, split=split).collect()
    want = expected_negatives(rows, 10)
    assert len(want) > 200 and Counter(map(tuple, got)) == Counter(want)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_tree_leaves_out_subtrees(monkeypatch):
    """Far clusters are not compared: the tree reads a small part of what a full comparison does."""
    import pandas as pd
    rng = np.random.default_rng(1)
    points = np.floor(np.concatenate([rng.normal(c, 1, (500, 4)) for c in (0, 200, 400, 600)]))
    base = pd.DataFrame({"vec_id": range(2000), "label": 1, "vector": list(points)})
    read, compare = [], hard_negatives.Search.compare
    monkeypatch.setattr(hard_negatives.Search, "compare", lambda s, rows, active: (read.append(len(rows) * len(active)), compare(s, rows, active)))
    asked = base.iloc[[1999]].assign(query=0, low=0.0, high=1e15)
    hard_negatives.Search(base, asked, True, 5, hard_negatives.Split(leaf=50, points=8))
    assert sum(read) < 1500


def expected_ranking(docs, items):
    words = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(r[1])) for r in docs]
    n_all, total = sum(map(bool, words)), sum(map(len, words))
    counts = [Counter(w) for w in words]
    held = Counter(t for c in counts for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for r, w, c in zip(docs, words, counts):
            m = 100 - 75 + 75 * len(w) * n_all // total
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)) if c[t])
            scores.append((-score, r[0] is None, r[0] or 0, r[0]))
        out += [(item, k + 1, s[3], -s[0]) for k, s in enumerate(sorted(scores)[:10]) if s[0] < 0]
    return out


@pytest.mark.parametrize("block, size", [(lexical_search.BLOCK, lexical_search.MAX_BYTES), (20, 300)])
def test_word_search_matches_scoring_every_document(spark, monkeypatch, block, size):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "MAX_BYTES", size)
    docs = documents()
    items = [(i, docs[i * 3][1]) for i in range(12)] + [(20, "The-THE the"), (20, "The-THE the"), (21, None), (22, "nowhere_met"), (23, ""), (None, "Word ing")]
    got = lexical_search.search(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter(expected_ranking(docs, items))


def test_word_search_of_empty_tables(spark):
    docs, items = frame(spark), spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []


def test_lists_are_not_read_to_their_end(monkeypatch):
    """One document far above the others ends the search early."""
    n = 5000
    impact = np.ones(2 * n, np.int64)
    impact[[3, n + 3]] = 100
    lists = lexical_search.Impacts(np.tile(np.arange(n), 2), np.repeat([0, 1], n), impact, n, 2)
    read, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda a: (read.append(len(a)), unique(a))[1])
    docs, scores = lists.search(np.array([0, 1]), np.array([1, 2]), 1)
    assert (docs.tolist(), scores.tolist()) == ([3], [300]) and sum(read) < 100
