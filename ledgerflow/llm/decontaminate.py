"""Find benchmark passages in documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.graph import saved

#: Lower-cases A-Z and turns every other ASCII byte but digits and a-z into a space.
NORMALISE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: The same words in the original text, for their offsets.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Benchmark text that one automaton holds; it takes some hundred bytes of memory a byte of text.
MAX_BYTES = 4 << 20


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMALISE).split()


def joined(words: list[bytes]) -> str:
    """Words between single spaces, a character for each byte, so that matches end at word ends."""
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(items: list[tuple[int | None, str | None]], window: int) -> ahocorasick.Automaton:
    """One automaton over every run of ``window`` words of every item; shorter items count whole."""
    found: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            part = words[i:i + window]
            found.setdefault(joined(part), (len(part), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for key, (length, ids) in found.items():
        automaton.add_word(key, (length, tuple(ids)))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set]:
    """Number of words, the positions of those inside a match, and the items matched."""
    words, items = words_of(text), set()
    if not words or not len(automaton):
        return len(words), np.empty(0, int), items
    norm = joined(words)
    matches = list(automaton.iter(norm))
    if not matches:
        return len(words), np.empty(0, int), items
    ends = np.cumsum([len(w) + 1 for w in words])  # of each word, where the space after it stands
    change = np.zeros(len(words) + 1, int)
    for end, (length, ids) in matches:
        last = int(np.searchsorted(ends, end))
        change[last + 1 - length] += 1
        change[last + 1] -= 1
        items.update(ids)
    return len(words), np.flatnonzero(change.cumsum()[:-1]), items


def spans_of(text: str, hit: np.ndarray) -> tuple[list[int], list[int]]:
    """Start and end in the original text of each run of hit words."""
    if not len(hit):
        return [], []
    at = [m.span() for m in WORD.finditer(text)]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [at[r[0]][0] for r in runs], [at[r[-1]][1] for r in runs]


def batches_of(items: list[tuple], limit: int) -> Iterator[list[tuple]]:
    """Consecutive items of at most ``limit`` characters together (or one longer item)."""
    batch, size = [], 0
    for item in items:
        size += len(item[1] or "")
        if batch and size > limit:
            yield batch
            batch, size = [], len(item[1] or "")
        batch.append(item)
    yield batch


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, keep: list[str] | None = None) -> DataFrame:
    """Mark the words of ``docs.text`` that lie in a run of ``window`` words of a benchmark item.

    Returns one row per document: ``row`` (a struct of the input columns in
    ``keep``, by default all), ``n_words``, ``n_hit``, ``items`` (ids of the
    matched items) and ``starts``, ``ends`` (character offsets of the hit
    passages in the original text).  NULL and empty texts have no words; an
    item without words matches nothing; one without an id still hits words
    but is not listed; repeated items count once.

    The driver reads the benchmark to build the automaton.  One of up to
    ``MAX_BYTES`` goes into one automaton that every task reads; a larger one
    is cut into such parts, and the documents are scanned once for each.
    """
    spark = docs.sparkSession
    items = [(r.item_id, r.text) for r in benchmark.select("item_id", "text").distinct().toLocalIterator()]
    parts = list(batches_of(sorted(items, key=lambda r: (r[1] or "", r[0] or 0)), MAX_BYTES))
    found = docs.select(F.struct("*").alias("doc"), F.array().cast("array<int>").alias("hit"),
                        F.array().cast("array<long>").alias("items"))
    for part in parts[:-1]:
        found = saved(found.select("doc", scanner(spark, part, window)("doc.text", "hit", "items").alias("found"))
                      .select("doc", "found.hit", "found.items"), "passages")
    last = scanner(spark, parts[-1], window)("doc.text", "hit", "items")
    row = F.struct(*(F.col("doc")[c].alias(c) for c in keep or docs.columns)).alias("row")
    return found.select(row, last.alias("found")).select(
        "row", "found.n_words", F.size("found.hit").cast("long").alias("n_hit"), "found.items", "found.starts", "found.ends")


def scanner(spark, items: list[tuple], window: int):
    """A column function that adds what one part of the benchmark hits to what earlier parts have hit."""
    shared = spark.sparkContext.broadcast(build_automaton(items, window))

    @F.pandas_udf("n_words long, hit array<int>, items array<long>, starts array<int>, ends array<int>")
    def found(text: pd.Series, before: pd.Series, listed: pd.Series) -> pd.DataFrame:
        rows = []
        for t, old, ids in zip(text, before, listed):
            n, hit, new = scan(t, shared.value)
            hit = np.union1d(hit, old).astype(int) if len(old) else hit
            rows.append((n, hit, sorted({*ids, *new} - {None}), *spans_of(t, hit)))
        return pd.DataFrame(rows, columns=["n_words", "hit", "items", "starts", "ends"])

    return found


def contaminated(n_words, n_hit):
    """The rule: some word is hit, and at least one in twenty."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
