"""Score documents by prediction by partial matching over a trie of byte contexts.

The trie counts which byte follows which context of up to five bytes in the
documents to learn from.  A byte is predicted from its longest known context;
if it never followed that, the model escapes to the next shorter one, where
the bytes just ruled out are excluded.

The trie holds every context that was met, however seldom.  It is never in one
place: contexts that end alike are kept together, in parts of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import small_batches
from ledgerflow.operators.graph import saved

ORDER = 5
#: Ends a text and pads the context of its first bytes; no UTF-8 text holds this byte.
END = b"\xff"
#: Contexts of up to this many bytes are known to every task: their number depends on the alphabet, not on the corpus.
SHORT = 2
#: Grams at least as common as one in this many -- so at most so many -- have their probability in a table that every task reads.
GRAMS = 1 << 22
#: Words at least as common as one in this many -- so at most so many -- are counted in a table that every task reads.
COMMON = 1 << 20
#: Bytes of text, and slots of the memory for predictions, that a task works on at once.
CHUNK, SLOTS = 1 << 20, 1 << 21
#: Different words and grams that a task counts before it hands them on.
HELD = 1 << 20


def hashes(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64).view(np.int64)


def pieces(texts: pd.Series) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The lower-case words of consecutive texts, some ``CHUNK`` bytes at a time, with the first text's position."""
    first, size, out = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode().lower()
        if out and size + len(raw) > CHUNK:
            yield first, out
            first, size, out = i, 0, []
        size += len(raw)
        out.append(raw.split())
    if out:
        yield first, out


def grams(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of every text, its end included, as a number that also holds the bytes before it.

    Yields at most ``CHUNK`` of them at once, with the text that each belongs to.
    """
    for i, words in enumerate(texts):
        raw = np.frombuffer(END * ORDER + b" ".join(words) + END, np.uint8)
        for at in range(0, len(raw) - ORDER, CHUNK):
            part = raw[at:at + CHUNK + ORDER].astype(np.uint64)
            n = len(part) - ORDER
            out = part[:n]
            for k in range(1, ORDER + 1):
                out = (out << np.uint64(8)) | part[k:k + n]
            yield out, np.full(n, i)


def gathered(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``grams`` of short texts put together into arrays of some ``CHUNK`` bytes."""
    held, size = [], 0
    for part in grams(texts):
        held.append(part)
        size += len(part[0])
        if size >= CHUNK:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of words (``is_word``, by hash) and grams: ``total`` in all texts, ``n`` in those to learn from.

    A task adds up the counts of its texts until it holds ``HELD`` different keys, so few rows leave it.
    """
    held = {(is_word, use): (np.zeros(0, np.int64), np.zeros(0, np.int64)) for is_word in (True, False) for use in (True, False)}

    def counted() -> Iterator[pd.DataFrame]:
        for (is_word, use), (keys, n) in held.items():
            yield pd.DataFrame({"is_word": is_word, "key": keys, "n": n * use, "total": n})
            held[is_word, use] = keys[:0], n[:0]

    for batch in batches:
        for first, texts in pieces(batch["text"]):
            uses = batch["learn"].iloc[first:first + len(texts)]
            for use in (True, False):
                part = [t for t, u in zip(texts, uses) if u == use]
                words = Counter(chain.from_iterable(part))
                found = [(True, hashes(words), np.fromiter(words.values(), np.int64, len(words)))]
                found += [(False, keys.view(np.int64), np.ones(len(keys), np.int64)) for keys, _ in gathered(part)]
                for is_word, *new in found:
                    keys, n = map(np.concatenate, zip(held[is_word, use], new))
                    keys, at = np.unique(keys, return_inverse=True)
                    held[is_word, use] = keys, np.bincount(at, n, len(keys)).astype(np.int64)
            if sum(len(keys) for keys, _ in held.values()) > HELD:
                yield from counted()
    yield from counted()


def nodes(gram: np.ndarray, n: np.ndarray, orders: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order, the sorted ends of that length of the grams with their counts."""
    out = []
    for order in orders:
        keys, at = np.unique(gram & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        out.append((keys, np.bincount(at, n, len(keys))))
    return out


@dataclass
class Trie:
    """Per order: sorted ``grams`` (context and byte) with ``counts``; sorted ``contexts`` with what follows them.

    ``seen`` occurrences of ``kinds`` different bytes followed a context, and
    ``shared`` is how often those kinds followed the next shorter context.
    """

    grams: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    seen: list[np.ndarray]
    kinds: list[np.ndarray]
    shared: list[np.ndarray]

    @classmethod
    def build(cls, levels: list[tuple[np.ndarray, np.ndarray]]) -> Trie:
        """From the ``nodes`` of every order."""
        trie = cls(*([] for _ in range(6)))
        for order, (gram, n) in enumerate(levels):
            contexts, child = np.unique(gram >> 8, return_inverse=True)
            shorter = trie.find(order - 1, gram & ((1 << 8 * order) - 1))[1] if order else n
            trie.grams.append(gram)
            trie.counts.append(n)
            trie.contexts.append(contexts)
            trie.seen.append(np.bincount(child, n, len(contexts)))
            trie.kinds.append(np.bincount(child, minlength=len(contexts)))
            trie.shared.append(np.bincount(child, shorter, len(contexts)))
        return trie

    def find(self, order: int, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each gram is in the trie, and its count."""
        keys, counts = self.grams[order], self.counts[order]
        if not len(keys):
            return np.zeros(len(gram), bool), np.zeros(len(gram), np.int64)
        at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
        found = keys[at] == gram
        return found, np.where(found, counts[at], 0)

    def log10(self, gram: np.ndarray) -> np.ndarray:
        """log10 of the probability of the last byte of each gram after those before it."""
        out, done = np.zeros(len(gram)), np.zeros(len(gram), bool)
        shared, symbols = np.zeros(len(gram)), np.zeros(len(gram))  # excluded at the next shorter context
        for order in range(ORDER, -1, -1):
            contexts = self.contexts[order]
            if not len(contexts):
                continue
            own = gram & ((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(contexts, own >> 8), len(contexts) - 1)
            here = (contexts[at] == own >> 8) & ~done
            found, n = self.find(order, own)
            kinds = self.kinds[order][at] - symbols
            whole = self.seen[order][at] - shared + kinds
            part = np.where(found, n, kinds)
            use = here & (whole > 0)
            out[use] += np.log10(part[use] / whole[use])
            done |= here & found
            shared = np.where(here, self.shared[order][at], shared)
            symbols = np.where(here, self.kinds[order][at], symbols)
        out[~done] -= np.log10(256 - symbols[~done])
        return out


class Predictor:
    """Looks up the common grams, and remembers those met so far, one for each slot.  Others are NaN."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        self.grams, self.values = grams, values
        self.known, self.value = np.full(SLOTS, -1), np.full(SLOTS, np.nan)

    def __call__(self, gram: np.ndarray) -> np.ndarray:
        slot = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 21)).view(np.int64)
        gram = gram.view(np.int64)
        out = self.value[slot]
        missed = np.flatnonzero(self.known[slot] != gram)
        if len(missed):
            new = gram[missed]
            at = np.minimum(np.searchsorted(self.grams, new), max(len(self.grams) - 1, 0))
            out[missed] = np.where(self.grams[at] == new, self.values[at], np.nan) if len(self.grams) else np.nan
            self.known[slot[missed]] = new
            self.value[slot[missed]] = out[missed]
        return out


def gram_values(counts: DataFrame) -> DataFrame:
    """``key``, ``total`` and ``value`` (log10 of the probability) of every gram in ``counts`` (``key``, ``n``, ``total``).

    Contexts that share their last bytes meet in one task, which builds the
    trie above them from all that was learnt, some ``CHUNK`` grams at a time.
    """
    end = F.col("key").bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    short = counts.where("n > 0").groupBy(end.alias("gram")).agg(F.sum("n").alias("n")).toPandas()
    shared = counts.sparkSession.sparkContext.broadcast(
        nodes(short["gram"].to_numpy(np.int64), short["n"].to_numpy(np.int64), range(SHORT + 1)))

    def above(keys: pd.Series) -> pd.Series:
        return keys.to_numpy() >> 8 & ((1 << 8 * (SHORT + 1)) - 1)

    def valued(rows: pd.DataFrame) -> pd.DataFrame:
        learnt = rows[rows["n"] > 0]
        longer = nodes(learnt["key"].to_numpy(), learnt["n"].to_numpy(), range(SHORT + 1, ORDER + 1))
        return pd.DataFrame({"key": rows["key"], "total": rows["total"],
                             "value": Trie.build(shared.value + longer).log10(rows["key"].to_numpy())})

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= CHUNK:
                rows = pd.concat(held)
                group = above(rows["key"])
                whole = group != group[-1]
                if whole.any():
                    yield valued(rows[whole])
                held, size = [rows[~whole]], 0
        if held:
            yield valued(pd.concat(held))

    group = F.shiftright("key", 8).bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    return (counts.select("key", "n", "total").repartition(group).sortWithinPartitions(group)
            .mapInPandas(parts, "key long, total long, value double"))


def score_texts(docs: DataFrame, learn: Column, keep: list[str]) -> DataFrame:
    """Score every ``docs.text`` with a byte model and a word model learnt from the rows where ``learn`` holds.

    Texts are lower-cased (A-Z) and white space is folded to single blanks.
    Returns one row per document: ``row`` (a struct of the input columns in
    ``keep``), ``n_tokens`` (words and one end), ``n_known`` (those met in
    learning), ``train_tokens``, ``base_score`` (log10 probability by word
    counts with 0.5 added to each) and ``score`` (log10 probability of the
    text's bytes and its end by the trie).  NULL counts as empty.  Without
    documents to learn from every byte is as likely as any other.

    Words and bytes are counted over all documents.  The common ones are
    looked up in memory; every other word of a document, and every other byte
    with its context, is joined with its probability.
    """
    spark = docs.sparkSession
    counts = saved(docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn"))
                   .mapInPandas(count_batches, "is_word boolean, key long, n long, total long")
                   .groupBy("is_word", "key").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "counts")
    words, n_learn = counts.where("is_word"), docs.where(learn).count()
    n, total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    train_tokens, kinds = n + n_learn, distinct + (n_learn > 0)
    below = train_tokens + 0.5 * (kinds + 1)
    often = words.where(F.col("total") >= total / COMMON).select("key", "n").toPandas().sort_values("key")
    grams = saved(gram_values(counts.where("not is_word")), "grams")
    size = grams.agg(F.sum("total")).first()[0] or 0
    usual = grams.where(F.col("total") >= size / GRAMS).select("key", "value").toPandas().sort_values("key")
    shared = spark.sparkContext.broadcast((usual["key"].to_numpy(np.int64), usual["value"].to_numpy(float),
                                           often["key"].to_numpy(np.int64), often["n"].to_numpy(np.int64)))

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, rare array<long>, rare_grams array<long>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        *common_grams, keys, counted = shared.value
        predict = Predictor(*common_grams)
        end = np.log10((n_learn + 0.5) / below)
        for batch in batches:
            rows, scores, seldom = [], [], []
            for _, texts in pieces(batch):
                distinct = {w: i for i, w in enumerate(set(chain.from_iterable(texts)))}
                hashed = hashes(distinct)
                at = np.minimum(np.searchsorted(keys, hashed), max(len(keys) - 1, 0))
                common = keys[at] == hashed if len(keys) else np.zeros(len(hashed), bool)
                n = np.where(common, counted[at], 0) if len(keys) else np.zeros(len(hashed))
                value = np.where(common, np.log10((n + 0.5) / below), 0)
                for text in texts:
                    ids = np.fromiter(map(distinct.__getitem__, text), np.int64, len(text))
                    rows.append((len(text) + 1, int((n[ids] > 0).sum()) + (n_learn > 0), value[ids].sum() + end, hashed[ids[~common[ids]]]))
                sums, others = np.zeros(len(texts)), [[] for _ in texts]
                for gram, text in gathered(texts):
                    value = predict(gram)
                    rare = np.isnan(value)
                    sums += np.bincount(text, np.where(rare, 0, value), len(texts))
                    gram, text = gram[rare].view(np.int64), text[rare]
                    first = np.flatnonzero(np.diff(text, prepend=-1))
                    for i, part in zip(text[first], np.split(gram, first[1:])):
                        others[i].append(part)
                scores.append(sums)
                seldom += [np.concatenate(o) if o else np.zeros(0, np.int64) for o in others]
            out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "rare"])
            out.insert(3, "score", np.concatenate(scores) if scores else [])
            out["rare_grams"] = seldom
            yield out

    with small_batches(spark):
        rows = saved(docs.select(F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("row_id"),
                                 scored("text").alias("found")).select("row", "row_id", "found.*"), "scores")
    probability = F.log10((F.col("n") + 0.5) / below)
    seldom = (words.where(F.col("total") < total / COMMON).select("is_word", "key", probability.alias("value"), (F.col("n") > 0).alias("met"))
              .union(grams.where(F.col("total") < size / GRAMS).select(F.lit(False), "key", "value", F.lit(False))))
    rare = (rows.select("row_id", F.lit(True).alias("is_word"), F.explode("rare").alias("key"))
            .union(rows.select("row_id", F.lit(False), F.explode("rare_grams"))))
    rest = rare.join(seldom, ["is_word", "key"]).groupBy("row_id").agg(
        F.sum(F.when(F.col("is_word"), F.col("value"))).alias("more"), F.count_if("met").alias("more_known"),
        F.sum(F.when(~F.col("is_word"), F.col("value"))).alias("more_score"))
    return rows.join(rest, "row_id", "left").select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
