"""Approximate nearest neighbours with a forest of hash-prefix trees.

A tree is a sorted array of long hash strings, one bit for each side of a
random hyperplane.  Vectors that share a longer prefix with the query lie
next to its place in the array and are likelier to be near.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Forest:
    """``trees`` sorted arrays of ``bits``-bit strings for each block of at most some ``block`` vectors.

    A query takes candidates until there are ``share`` times the block's
    vectors, or ``least`` if that is more, from each tree on average.
    The defaults find over nine in ten of the true neighbours even of
    vectors without any clusters; clustered ones need a far smaller share.
    """

    trees: int = 100
    bits: int = 24
    share: float = 1 / 250
    least: int = 20
    block: int = 1 << 14
    seed: int = 0


def prefix_candidates(base: np.ndarray, queries: np.ndarray, forest: Forest) -> np.ndarray:
    """Which vectors of ``base`` (columns) are candidates for each query (rows).

    Every tree is descended to the query's longest prefix match; then all
    trees ascend together, one bit at a time, until the vectors below the
    nodes reached are enough.
    """
    rng, centre = np.random.default_rng(forest.seed), base.mean(0)
    n, bits = len(base), forest.bits
    values = 1 << np.arange(bits - 1, -1, -1, dtype=np.int64)
    # For each depth, the first string with the query's prefix and the first after those.
    step = (1 << np.arange(bits, -1, -1, dtype=np.int64))[:, None]
    trees, found = [], np.zeros((bits + 1, len(queries)), np.int64)
    for _ in range(forest.trees):
        planes = rng.standard_normal((base.shape[1], bits))
        strings = ((base - centre) @ planes > 0) @ values
        order = np.argsort(strings, kind="stable")
        first = ((queries - centre) @ planes > 0) @ values // step * step
        low, high = (np.searchsorted(strings[order], x) for x in (first, first + step))
        found += high - low
        trees.append((order, low, high))
    wanted = min(max(forest.least, forest.share * n) * forest.trees, n * forest.trees)
    depth = bits - np.argmax(found[::-1] >= wanted, axis=0)
    out = np.zeros((len(queries), n), bool)
    for order, low, high in trees:
        for q, d in enumerate(depth):
            out[q, order[low[d, q]:high[d, q]]] = True
    return out


def nearest_in_block(part: pd.DataFrame, k: int, forest: Forest) -> pd.DataFrame:
    """The ``k`` nearest candidates in this block for every query sent to it."""
    part = part.sort_values(["is_query", "vec_id"], kind="stable")
    vectors = np.array(part["embedding"].tolist(), dtype=np.float64)
    asked, ids = part["is_query"].to_numpy(bool), part["vec_id"].to_numpy(np.int64)
    base, base_ids, out = vectors[~asked], ids[~asked], []
    if len(base):
        for start in range(0, int(asked.sum()), 1024):  # a mask of 1024 queries by a block stays small
            queries, query_ids = vectors[asked][start:start + 1024], ids[asked][start:start + 1024]
            for query, query_id, near in zip(queries, query_ids, prefix_candidates(base, queries, forest)):
                at = np.flatnonzero(near & (base_ids != query_id))
                distance = np.sqrt(((base[at] - query) ** 2).sum(1))
                best = np.lexsort((base_ids[at], distance))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": base_ids[at][best], "score": distance[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, forest: Forest = Forest()) -> DataFrame:
    """The ``k`` nearest vectors found for each vector where ``is_query`` holds, by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; the result ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (the distance in double
    precision), ties to the smaller id.  A vector is no candidate for itself.
    One that is NULL, zero or has NULL or non-finite components takes no
    part, nor does one without an id; repeated rows count once; vectors of
    different length are never compared.

    Vectors are dealt into blocks by a hash of their id, each with a forest of its own,
    and the queries go to every block, so no task holds more than a block
    and the queries, and copies of one vector are spread evenly.
    """
    x = F.col("embedding")
    usable = (F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0))
    rows = vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", "embedding").distinct()
    blocks = -(-max(rows.count(), 1) // forest.block)
    dealt = rows.select("vec_id", "embedding", F.lit(False).alias("is_query"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    asked = rows.where(is_query).select("vec_id", "embedding", F.lit(True).alias("is_query"),
                                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        return nearest_in_block(part, k, forest)

    found = (dealt.union(asked).groupBy("block", F.size("embedding"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
