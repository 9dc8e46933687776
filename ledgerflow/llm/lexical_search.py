"""Ranked search by words with the Best Position Algorithm.

Every word has an impact list: the documents that hold it, the greatest
contribution to a score first.  The lists of a query's words are read side by
side.  A document met in one list is looked up in all others at once, and the
places it has there count as seen.  Up to its best position, a list is seen
without a gap, so no unseen document can score more than the impacts there.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.graph import saved

#: Documents searched by one task.
BLOCK = 1 << 14
#: Queries are answered in parts of about this many bytes of text.
MAX_BYTES = 1 << 22
#: Entries first read from each list; every further step reads twice as many.
STEP = 16
#: Percent of the length adjustment of a document's score.
LENGTH_WEIGHT = 75

#: Bytes between words become blanks, A-Z becomes a-z; digits, letters and all beyond ASCII form words.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Impacts:
    """The impact lists of one block of documents."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int, vocabulary: int):
        by_doc = np.lexsort((term, doc))
        self.docs, self.vocabulary = docs, vocabulary
        self.key, self.impact = (doc * vocabulary + term)[by_doc], impact[by_doc]
        order = np.lexsort((doc, -impact, term))
        self.doc_at, self.impact_at = doc[order], impact[order]
        self.start = np.searchsorted(term[order], np.arange(vocabulary + 1))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.place = place[by_doc]

    def search(self, query: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores, ties to the smaller number."""
        held = self.start[query + 1] > self.start[query]
        query, times = query[held], times[held]
        begin, end = self.start[query], self.start[query + 1]
        best, depth, step = begin.copy(), 0, STEP
        seen, met = np.zeros(len(self.doc_at), bool), np.zeros(self.docs, bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while (best < end).any():
            read = np.unique(np.concatenate([self.doc_at[b + depth:min(b + depth + step, e)] for b, e in zip(begin, end)]))
            new = read[~met[read]]
            met[new] = True
            # Direct access: every new document in all lists.
            wanted = (new[:, None] * self.vocabulary + query).ravel()
            at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            hit = self.key[at] == wanted
            seen[self.place[at[hit]]] = True
            total = np.where(hit, self.impact[at], 0).reshape(-1, len(query)) @ times
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, total])
            first = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[first], scores[first]
            for i, (b, e) in enumerate(zip(best, end)):
                gap = np.flatnonzero(~seen[b:min(b + 2 * step, e)])[:1]
                while b < e and not len(gap):
                    b = min(b + 2 * step, e)
                    gap = np.flatnonzero(~seen[b:min(b + 2 * step, e)])[:1]
                best[i] = b + gap[0] if len(gap) else e
            limit = np.where(best < end, self.impact_at[np.maximum(best - 1, begin)], 0) @ times
            if len(docs) == k and limit < scores[-1]:
                break
            depth, step = depth + step, 2 * step
        return docs[scores > 0], scores[scores > 0]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every query text.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``, a whole number above 0; ties go to the smaller ``doc_id``.
    A word weighs more the fewer documents hold it, and its occurrences count
    less the more there are and the longer the document is (BM25 in whole
    numbers).  Words repeated in a query count each time.

    A NULL text has no words.  Repeated queries are answered once; repeated
    documents are ranked each, a NULL id last.  A query that shares no word
    with a document has no rows.
    """
    spark = docs.sparkSession
    asked = saved(queries.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, found = size // MAX_BYTES + 1, None
    for part in range(parts):
        some = asked.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).select("query", "text")
        more = search_part(docs, {r["query"]: Counter(terms(r["text"])) for r in some.toLocalIterator()}, k)
        found = more if found is None else found.union(more)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).join(asked.select("query", "item_id"), "query")
            .select("item_id", "rank", "doc_id", "score"))


def search_part(docs: DataFrame, asked: dict[int, Counter], k: int) -> DataFrame:
    """The ``k`` best documents of each block for the word counts in ``asked``."""
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
    shared = spark.sparkContext.broadcast(numbers)

    @F.pandas_udf("n long, terms array<int>, times array<int>")
    def counted(text: pd.Series) -> pd.DataFrame:
        rows = []
        for t in text:
            found = terms(t)
            known = np.fromiter((shared.value.get(x, -1) for x in found), np.int32, len(found))
            rows.append((len(found), *np.unique(known[known >= 0], return_counts=True)))
        return pd.DataFrame(rows, columns=["n", "terms", "times"])

    rows = saved(docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), counted("text").alias("c"))
                 .select("doc_id", "row_id", "c.*"), "word-counts")

    def holders(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value), np.int64)
        for frame in frames:
            for start in range(0, len(frame), 1000):
                total += np.bincount(np.concatenate(frame["terms"].iloc[start:start + 1000].tolist()), minlength=len(total))
        yield pd.DataFrame({"term": np.flatnonzero(total), "docs": total[total > 0]})

    filled, length = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(numbers), np.int64)
    if numbers:
        for r in rows.select("terms").mapInPandas(holders, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toLocalIterator():
            held[r["term"]] = r["docs"]
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in held], np.int64)
    plan = spark.sparkContext.broadcast((weights, [(q, np.array([numbers[t] for t in c], np.int64), np.array(list(c.values()), np.int64))
                                                   for q, c in asked.items()]))

    def best(block: pd.DataFrame) -> pd.DataFrame:
        weights, queries = plan.value
        block = block.sort_values(["doc_id", "row_id"], na_position="last", ignore_index=True)
        sizes = block["terms"].map(len).to_numpy()
        doc = np.repeat(np.arange(len(block)), sizes)
        term, times = (np.concatenate(block[c].tolist()).astype(np.int64) for c in ("terms", "times"))
        scale = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * block["n"].to_numpy(np.int64) * filled // length
        impact = weights[term] * (10**9 * times // (1000 * times + 8 * scale[doc]))
        some = impact > 0
        out = []
        if some.any():
            lists = Impacts(doc[some], term[some], impact[some], len(block), len(weights))
            for query, words, repeats in queries:
                rows, scores = lists.search(words, repeats, k)
                out.append(pd.DataFrame({"query": query, "doc_id": block["doc_id"].iloc[rows], "row_id": block["row_id"].iloc[rows], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "doc_id": [], "row_id": [], "score": []})

    blocks = rows.count() // BLOCK + 1
    kind = rows.schema["doc_id"].dataType.simpleString()
    dealt = rows.where(F.size("terms") > 0).withColumn("block", F.pmod(F.xxhash64("row_id"), F.lit(blocks)))
    return (dealt.repartition(blocks, "block").groupBy("block")
            .applyInPandas(best, f"query long, doc_id {kind}, row_id long, score long"))
