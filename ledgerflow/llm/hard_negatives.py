"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

A node of the tree splits its vectors among several of them, each going to the
nearest.  For every split point it stores how near and how far the vectors of
each subtree lie, so a search for vectors at certain distances can leave out
the subtrees that hold none.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.graph import saved


@dataclass(frozen=True)
class Split:
    """``points`` split points a node; sets of at most ``leaf`` vectors are searched one by one.

    A tree holds some ``block`` vectors and answers ``queries`` queries at once.
    """

    points: int = 16
    leaf: int = 2048
    block: int = 1 << 14
    queries: int = 1 << 12
    seed: int = 0


@dataclass
class Node:
    rows: np.ndarray
    points: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0))


def grow(vectors: np.ndarray, rows: np.ndarray, split: Split, rng: np.random.Generator) -> Node:
    """The tree over ``vectors[rows]``; vectors that no split point tells apart share a leaf."""
    if len(rows) <= split.leaf:
        return Node(rows)
    points = vectors[rng.choice(rows, split.points, replace=False)]
    away = distances(vectors[rows], points)
    nearest = away.argmin(1)
    parts = [part for j in range(split.points) if len(part := np.flatnonzero(nearest == j))]
    if len(parts) == 1:
        return Node(rows)
    return Node(rows, points, np.array([away[p].min(0) for p in parts]), np.array([away[p].max(0) for p in parts]),
                [grow(vectors, rows[p], split, rng) for p in parts])


class Search:
    """The best ``k`` rows of a block for queries that each ask for scores from ``low`` to ``high``.

    Scores are inner products of whole numbers.  A coordinate that gives all
    vectors of the block the same length turns them into distances.
    """

    def __init__(self, base: pd.DataFrame, asked: pd.DataFrame, same: bool, k: int, split: Split):
        self.base = base.sort_values("vec_id", kind="stable", ignore_index=True)
        self.vectors, self.queries = (np.array(t["vector"].tolist(), np.float64) for t in (self.base, asked))
        self.labels, self.ids = self.base["label"].to_numpy(), self.base["vec_id"].to_numpy()
        self.asked, self.same, self.k = asked, same, k
        self.label, self.own = asked["label"].to_numpy(), asked["vec_id"].to_numpy()
        self.low, self.high = (asked[c].to_numpy(np.float64) for c in ("low", "high"))
        lengths = (self.vectors ** 2).sum(1)
        self.square = lengths.max() + (self.queries ** 2).sum(1)
        self.lifted = np.column_stack([self.vectors, np.sqrt(lengths.max() - lengths)])
        self.from_ = np.column_stack([self.queries, np.zeros(len(asked))])
        self.score = np.full((len(asked), k), -np.inf)
        self.row = np.zeros((len(asked), k), np.int64)
        self.visit(grow(self.lifted, np.arange(len(self.base)), split, np.random.default_rng(split.seed)), np.arange(len(asked)))

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not node.children:
            return self.compare(node.rows, active)
        away = distances(self.from_[active], node.points)
        for low, high, child in zip(node.low, node.high, node.children):
            # Half a point to either side leaves room for rounding: scores are whole numbers.
            near, far = (np.sqrt(np.maximum(self.square[active] - 2 * s, 0))[:, None]
                         for s in (self.high[active] + 0.5, np.maximum(self.low, self.score[:, -1])[active] - 0.5))
            holds = (np.maximum(away - far, near - away) <= high) & (away + far >= low)
            if len(some := active[holds.all(1)]):
                self.visit(child, some)

    def compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        """Score every row of a leaf and keep the best, ties to the smaller id."""
        for start in range(0, len(active), 256):
            some = active[start:start + 256]
            score = self.queries[some] @ self.vectors[rows].T
            least = np.maximum(self.low, self.score[:, -1])[some, None]
            query, at = np.nonzero((score >= least) & (score <= self.high[some, None]))
            score, query, at = score[query, at], some[query], rows[at]
            fits = ((self.labels[at] == self.label[query]) == self.same) & (self.ids[at] != self.own[query])
            score, query, at = score[fits], query[fits], at[fits]
            # Those that may be among the best join the best so far; each query keeps its first k.
            changed = np.unique(query)
            query = np.concatenate([query, np.repeat(changed, self.k)])
            score, at = np.concatenate([score, self.score[changed].ravel()]), np.concatenate([at, self.row[changed].ravel()])
            order = np.lexsort((at, -score, query))
            first = np.searchsorted(query[order], changed)[:, None] + np.arange(self.k)
            self.score[changed], self.row[changed] = score[order][first], at[order][first]

    def found(self) -> pd.DataFrame:
        query, place = np.nonzero(self.score > -np.inf)
        return pd.DataFrame({"query": self.asked["query"].to_numpy()[query], "found_id": self.ids[self.row[query, place]],
                             "score": self.score[query, place].astype(np.int64)})


def best_rows(rows: DataFrame, asked: DataFrame, same: bool, k: int, split: Split) -> DataFrame:
    """The ``k`` best-scoring ``rows`` for each row of ``asked``, with (``same``) or without its label.

    Returns ``query``, ``rank``, ``found_id`` and ``score``.  Rows and queries
    are dealt into blocks by hash; every pair of blocks is one task's work.
    """
    number = lambda df, size: -(-max(df.count(), 1) // size)
    blocks, parts = number(rows, split.block), number(asked, split.queries)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    none = F.lit(None).cast("long")
    base = rows.select("vec_id", "label", "vector", none.alias("query"), none.alias("low"), none.alias("high"),
                       one("vec_id", blocks).alias("block"), every(parts).alias("part"))
    asked = asked.select("vec_id", "label", "vector", "query", "low", "high",
                         every(blocks).alias("block"), one("query", parts).alias("part"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        is_query = part["query"].notna()
        if is_query.all() or not is_query.any():
            return pd.DataFrame({"query": [], "found_id": [], "score": []})
        return Search(part[~is_query], part[is_query].astype({"query": "int64"}), same, k, split).found()

    found = (base.union(asked).groupBy("block", "part", F.size("vector"))
             .applyInPandas(search, "query long, found_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "found_id", "score")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: int = 256, split: Split = Split()) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the most similar rows of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; each component x
    counts as floor(``scale`` * x), and rows are ranked by inner product, ties
    to the smaller id.  A negative must score between the two percentages in
    ``window`` of the positive's score; nearer ones are likely mislabelled.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Scores are exact up to 2^53.

    A row takes no part if its id, label, vector or any component is NULL or
    not finite.  Repeated rows count once; vectors of different length are
    never compared; an anchor without positives, or a positive without
    negatives in its window, has no rows.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = saved(vectors.where(usable).select(F.col("vec_id").cast("long"), "label", whole.alias("vector"), is_anchor.alias("is_anchor")).distinct(), "vectors")
    limit = F.lit(1 << 62)
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector", F.col("vec_id").alias("query"), (-limit).alias("low"), limit.alias("high"))
    near = saved(best_rows(rows, anchors, True, positives, split)
                 .select(F.monotonically_increasing_id().alias("query"), F.col("query").alias("vec_id"),
                         F.col("found_id").alias("positive_id"), F.col("score").alias("high")), "positives")
    low = F.ceil(F.col("high") * window[0] / F.lit(100)).cast("long")
    asked = near.select("query", "vec_id", low.alias("low"), F.floor(F.col("high") * window[1] / F.lit(100)).cast("long").alias("high"))
    found = best_rows(rows, asked.join(anchors.select("vec_id", "label", "vector"), "vec_id"), False, negatives, split)
    return found.join(near, "query").select(F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"),
                                            F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
