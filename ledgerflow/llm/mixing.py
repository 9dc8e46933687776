"""Mix the sources of a corpus to target weights, in blocks of words."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.common import WORD, whole_row, with_start, word_count
from ledgerflow.operators.graph import saved

#: Slots that one row of the drawn counts unfolds to at once.
RUN = 1 << 16


@dataclass(frozen=True)
class Mix:
    """How much of each source to take.

    Sources in code point order (NULL last) get ``weights`` in turn.  The mix
    has ``share`` times the words of the corpus; no source is repeated more
    than ``most`` times.  ``block`` is the length of a block in words; only the
    last of a source is shorter.  ``shards`` is the number of output shards.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    most: float = 2.0
    block: int = 128
    shards: int = 64
    seed: int = 0


def targets(sizes: np.ndarray, mix: Mix) -> np.ndarray:
    """Words to take from each source; what a full source can't take goes to the others by weight."""
    weights = np.resize(np.array(mix.weights, float), len(sizes))
    most = sizes * mix.most
    goal, full = np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    while not full.all():
        goal = np.where(full, most, 0.0)
        goal[~full] = (mix.share * sizes.sum() - goal.sum()) * weights[~full] / weights[~full].sum()
        over = ~full & (goal > most)
        if not over.any():
            return goal
        full |= over
    return most.astype(float)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of range(size), one for each key, takes each index.

    A four-round Feistel network permutes the next even power of two; an
    index that lands outside the range goes round again.
    """
    half = (np.maximum(np.ceil(np.log2(np.maximum(size, 2)) / 2), 1)).astype(np.uint64)
    mask, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(1, 5):
            mixed = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


@F.pandas_udf(T.LongType())
def permuted_block(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


def plan(rows: DataFrame, mix: Mix) -> pd.DataFrame:
    """One line per source: its size, target, number of blocks and of slots to fill."""
    found = rows.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = np.array([r.source_size for r in found], dtype=np.int64)
    goal = targets(sizes, mix)
    blocks = -(-sizes // mix.block)
    return pd.DataFrame({"source": [r.source for r in found], "source_no": range(len(found)), "source_size": sizes, "target": goal,
                         "blocks": blocks, "slots": np.minimum(np.rint(goal / np.maximum(sizes, 1) * blocks), mix.most * blocks).astype(np.int64)})


def draw_counts(slots: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many slots of each source (columns) every shard (rows) holds.

    The shards are equally long, to one slot.  Each draws its counts by a
    multinomial over what the sources have left, so all slots are used up.
    """
    left, drawn = slots.copy(), np.zeros((shards, len(slots)), np.int64)
    for i, counts in enumerate(drawn):
        length = left.sum() // (shards - i)
        while counts.sum() < length:
            room = left - counts
            counts[:] = np.minimum(counts + rng.multinomial(length - counts.sum(), room / room.sum()), left)
        left -= counts
    return drawn


def draw_slots(spark, sources: pd.DataFrame, mix: Mix) -> DataFrame:
    """The block of every slot of the mix: ``source_no``, ``shard``, ``round`` and ``block_no``.

    Every shard draws how many blocks of each source it holds.  A source's
    slots 0, 1, ... map through its permutation, so every block is used once
    before one is used again (``round`` 1).
    """
    counts = draw_counts(sources["slots"].to_numpy(), mix.shards, np.random.default_rng(mix.seed))
    firsts = counts.cumsum(axis=0) - counts
    runs = [(int(source), int(shard), int(firsts[shard, source]), int(counts[shard, source]), int(sources["blocks"][source]))
            for shard, source in np.argwhere(counts)]
    drawn = spark.createDataFrame(runs, "source_no int, shard int, first long, n long, blocks long")
    starts = drawn.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(RUN).cast("long"))))
    until = F.least(F.col("n"), F.col("from") + RUN) - 1
    slots = (starts.repartition("source_no", "shard", "from")
             .withColumn("slot", F.explode(F.sequence(F.col("first") + F.col("from"), F.col("first") + until))))
    key = F.col("source_no") + F.lit(mix.seed * 1_000_003 + 1)
    return slots.select("source_no", "shard", F.expr("cast(slot div blocks as int)").alias("round"),
                        permuted_block(F.col("slot") % F.col("blocks"), "blocks", key).alias("block_no"))


def take(docs: DataFrame, mix: Mix, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Measure the documents and draw the mix.

    Returns the documents (``row``: a struct of the columns in ``keep``,
    ``row_id``, ``size``, ``source_size``, ``target``) and the passages taken
    (``row_id``, ``shard``, ``round``, and the words ``start`` to ``end`` of
    the document, ``end`` exclusive).
    """
    spark = docs.sparkSession
    rows = saved(docs.select(whole_row(docs, keep), "doc_id", "source", F.monotonically_increasing_id().alias("row_id"),
                             word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")), "sizes")
    sources = plan(rows, mix)
    table = spark.createDataFrame(
        [(None if r.source is None else str(r.source), r.source_no, r.source_size, r.target, mix.block) for r in sources.itertuples()],
        "name string, source_no int, source_size long, target double, block long")
    narrow = rows.select("doc_id", "source", "row_id", "size", "text_hash")
    placed = with_start(narrow.where("size > 0"), "source", ["doc_id", "text_hash"], F.col("size"), "at")
    pieces = (placed.join(table, placed.source.eqNullSafe(table.name))
              .withColumn("block_no", F.explode(F.expr("sequence(at div block, (at + size - 1) div block)")))
              .select("source_no", "block_no", "row_id", F.greatest(F.lit(0), F.expr("block_no * block - at")).alias("start"),
                      F.least("size", F.expr("(block_no + 1) * block - at")).alias("end")))
    # The slots unfold from a few drawn counts, so their size can't be told from their source: never broadcast them.
    passages = (pieces.join(draw_slots(spark, sources, mix).hint("merge"), ["source_no", "block_no"])
                .select("row_id", "shard", "round", "start", "end"))
    measured = rows.join(table, rows.source.eqNullSafe(table.name)).select("row", "row_id", "size", "source_size", "target")
    return measured, passages


def taken_words(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    One row per input row: ``doc_id``, ``size``, ``source_size``, ``target``
    (both of its source) and ``taken``.  NULL and empty texts have size 0 and
    are never taken; NULL is a source of its own.
    """
    measured, passages = take(docs, mix, ["doc_id"])
    words = passages.groupBy("row_id").agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
    return measured.join(words, "row_id", "left").select(
        "row.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document has one row for each round in which the mix takes some of it;
    ``text`` is what that round takes, in the document's order, and
    ``n_chars``, if there is such a column, its length.
    """
    measured, passages = take(docs, mix, docs.columns)
    parts = passages.groupBy("row_id", "round").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("parts"))
    flat = F.flatten(F.transform("parts", lambda p: F.array(p["start"], p["end"])))
    rows = (measured.join(parts, "row_id")
            .withColumn("text", cut("row.text", flat, "size")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def passages_of(text: str, bounds: np.ndarray, size: int) -> str:
    """The words between each pair of ``bounds``; neighbouring passages keep the space between them."""
    pairs = np.asarray(bounds).reshape(-1, 2)
    breaks = np.flatnonzero(pairs[1:, 0] != pairs[:-1, 1])
    starts, ends = pairs[[0, *(breaks + 1)], 0], pairs[[*breaks, -1], 1]
    if starts[0] == 0 and ends[0] == size:
        return text
    at = [m.span() for m in re.finditer(WORD, text)]
    return "\n".join(text[at[s][0]:at[e - 1][1]] for s, e in zip(starts, ends))


@F.pandas_udf(T.StringType())
def cut(text: pd.Series, bounds: pd.Series, size: pd.Series) -> pd.Series:
    return pd.Series([passages_of(*x) for x in zip(text, bounds, size)], dtype=object)
