"""Near-duplicate groups by exact Jaccard similarity, found through bottom-k sketches.

One hash function orders the shingles of all texts.  A text's sketch holds its
smallest shingles; two similar texts share one of them almost surely, so they
meet in its inverted list.  Shingles that very many texts hold come last in
the order, which keeps passages of common text out of the sketches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from ledgerflow.llm.common import setting, small_batches, whole_row
from ledgerflow.operators.graph import components, saved, working_tables

#: Shingles are counted in this many cells to learn which ones are common.
CELLS = 1 << 20
#: Cells travel in this many blocks when the counts of all tasks are added.
BLOCKS = 64
#: A similar pair shares no value of its sketches at most this often.
MISS = 1e-9
#: Values compared to estimate a pair's similarity before the exact check.
ESTIMATE = 64
#: From this size on, a scan is filtered by a Bloom filter of the other side of its join before it is shuffled.
SCAN_FILTER = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def shingle_set(text: str | None, width: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of one text.

    Words are split at ASCII white space after lower-casing A-Z; fewer than
    ``width`` make one shingle, none an empty set.  ``known`` keeps word hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    for w in words:
        if w not in known:
            known[w] = xxhash.xxh3_64_intdigest(w)
    hashes = np.fromiter((known[w] for w in words), np.uint64, len(words))
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        total = (total ^ hashes[i:len(words) - span + 1 + i]) * ODD[i % 4]
        total ^= total >> np.uint64(32)
    total *= ODD[1]
    return np.unique((total ^ total >> np.uint64(29)).view(np.int64))


def retained(values: np.ndarray, common: np.ndarray, share: float) -> tuple[int, np.ndarray]:
    """How many values of one set are uncommon, and its sketch: the first values, those in ``common`` cells last.

    Of a set's values, all but ``share`` can be missing from a similar set, so
    that many and one more always suffice.  Fewer do if most of the set is
    uncommon: each further value lowers the chance that none is shared.
    """
    late = common[values & (CELLS - 1)]
    first = len(values) - math.ceil(share * len(values) - 1e-9) + 1
    unshared = (1 - share) / share / max(1 - late.mean(), 1e-9)
    if unshared < 1:
        first = min(first, math.ceil(math.log(MISS) / math.log(unshared)))
    own = values[~late]
    return len(own), np.concatenate([own, values[late]])[:first]


def sketched(docs: DataFrame, width: int, keep: list[str] | None) -> tuple[DataFrame, np.ndarray]:
    """The documents with their ``digest`` (equal for equal sets), number ``n`` and first values (``sketch``, their upper half) of shingles.

    Also returns which cells hold several times as many shingles as the average cell, counted on the same pass.
    """
    given = docs.select(whole_row(docs, keep), F.monotonically_increasing_id().alias("row_id"), "text")
    schema = StructType([StructField(f.name, f.dataType) for f in given.schema]
                        + [StructField("digest", BinaryType()), StructField("n", LongType()), StructField("sketch", ArrayType(IntegerType())),
                           StructField("block", IntegerType()), StructField("counts", BinaryType())])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, kinds = np.zeros(CELLS, np.int32), []
        for batch in batches:
            known: dict[bytes, int] = {}
            sets = [shingle_set(t, width, known) for t in batch.column(2).to_pylist()]
            if sets:
                total += np.bincount(np.concatenate(sets) & (CELLS - 1), minlength=CELLS).astype(np.int32)
            made = [pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s[:ESTIMATE] >> 32 for s in sets], pa.list_(pa.int32())), pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())]
            kinds = [c.type for c in batch.columns + made[:3]]
            yield pa.RecordBatch.from_arrays(batch.columns + made, schema.names)
        if total.any():
            parts = [part.tobytes() for part in total.reshape(BLOCKS, -1)]
            yield pa.RecordBatch.from_arrays([pa.nulls(BLOCKS, k) for k in kinds] + [pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary())], schema.names)

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = reduce(np.add, (np.frombuffer(c, np.int32).astype(np.int64) for c in part["counts"]))
        return pd.DataFrame({"block": part["block"].iloc[:1], "counts": [total.tobytes()]})

    with small_batches(docs.sparkSession):
        made = saved(given.mapInArrow(prepare, schema), "shingles")
    counts = np.zeros((BLOCKS, CELLS // BLOCKS), np.int64)
    for row in (made.where("block IS NOT NULL").select("block", "counts").groupBy("block")
                .applyInPandas(add, "block int, counts binary").toLocalIterator()):
        counts[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return made.where("block IS NULL").drop("block", "counts"), counts.ravel() > max(4 * counts.mean(), 32)


def similar(pairs: DataFrame, sets: DataFrame, width: int, share: float) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose sets have at least ``share`` of their union in common.

    The smallest values of the union estimate the share and drop pairs far
    below it; the whole sets decide on the others.
    """
    def beside(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("id").alias(side), F.col(column).alias(f"{side}_{column}")), side)
        return pairs

    both = F.array_intersect("a_sketch", "b_sketch")
    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, ESTIMATE)

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        known: dict[bytes, int] = {}
        out = []
        for pair in zip(a, b):
            one, other = (shingle_set(t, width, known) for t in pair)
            common = len(np.intersect1d(one, other, assume_unique=True))
            out.append(common * 100 >= (len(one) + len(other) - common) * round(100 * share))
        return pd.Series(out, dtype=bool)

    with working_tables() as keep:
        pairs = saved(pairs, "pairs")
        likely = saved(beside(pairs, sets, "sketch").where(F.size(F.array_intersect(union, both)) >= F.size(union) * (share - 0.3)).select("a", "b"), "likely")
        wanted = saved(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), "wanted")
        with small_batches(sets.sparkSession, 200), setting(sets.sparkSession, SCAN_FILTER, "0"):
            # Ids are never negative; Spark makes a Bloom filter only of a table that has a condition.
            texts = saved(sets.select("id", "text").join(wanted.where("id >= 0"), "id", "left_semi"), "texts")
            return keep(saved(beside(likely, texts, "text").where(alike("a_text", "b_text")).select("a", "b"), "links"))


def links(rows: DataFrame, distinct: DataFrame, crowded: np.ndarray, width: int, share: float) -> DataFrame:
    """Pairs (``a``, ``b``) that chain all similar sets together.

    ``rows`` has ``id``, ``text``, the size ``n`` of its set and ``sketch`` (the
    first ``ESTIMATE`` values); only those in ``distinct``, one per different
    set, are compared.  Texts stay where they are until a pair needs them.  In every inverted list, all
    members are first compared with the most typical one.  What that links
    needs no further comparison within itself, so only pairs of different
    groups are left to compare, and a large group of similar texts costs a
    few comparisons a member.
    """
    common = rows.sparkSession.sparkContext.broadcast(crowded)

    @F.pandas_udf("own int, first array<long>")
    def first_values(text: pd.Series) -> pd.DataFrame:
        known: dict[bytes, int] = {}
        return pd.DataFrame([retained(shingle_set(t, width, known), common.value, share) for t in text], columns=["own", "first"])

    with working_tables() as keep:
        with small_batches(rows.sparkSession):
            lists = saved(rows.where("n > 0").select("id", "n", first_values("text").alias("s")), "sketches")
        lists = saved(lists.join(distinct, "id", "left_semi").select("id", "n", "s.own", F.posexplode("s.first").alias("at", "value")), "lists")
        lists = keep(saved(lists.join(lists.groupBy("value").count().where("count > 1").select("value"), "value", "left_semi"), "shared-lists"))

    def possible(a: str, b: str) -> Column:
        """Whether two sets can be similar if this is the first value that they share."""
        n_a, n_b, at_a, at_b = (F.col(x + c) for c in ("n", "at") for x in (a, b))
        return F.least(n_a - at_a, n_b - at_b) * (100 + round(100 * share)) >= (n_a + n_b) * round(100 * share)

    def compared(left: DataFrame, right: DataFrame) -> DataFrame:
        """The similar ones among the pairs of ``left`` with ``right`` that may be, each in a group of its own."""
        other = right.select("value", *(F.col(c).alias(f"r_{c}") for c in ("id", "n", "at", "label")))
        pairs = left.join(other, "value").where((F.col("label") != F.col("r_label")) & possible("", "r_"))
        pairs = pairs.select(F.least("id", "r_id").alias("a"), F.greatest("id", "r_id").alias("b")).distinct()
        return similar(pairs, rows, width, share)

    alone = lists.withColumn("label", F.col("id"))
    typical = alone.groupBy("value").agg(F.min(F.struct("own", "id", "n", "at", "label")).alias("hub")).select("value", "hub.*")
    found = compared(alone, typical)
    members = saved(lists.join(components(found).withColumnRenamed("node", "id"), "id", "left")
                    .withColumn("label", F.coalesce("label", "id")), "members")
    mixed = members.groupBy("value").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    left = members.join(mixed.select("value"), "value", "left_semi")
    return found.union(compared(left, left))


def similar_texts(docs: DataFrame, width: int = 5, share: float = 0.8, keep: list[str] | None = None) -> DataFrame:
    """Group the documents chained by shingle sets with a Jaccard similarity of at least ``share``.

    Returns one row per input row: ``row`` (a struct of the input columns in
    ``keep``, by default all), ``row_id`` (unique), ``n_shingles`` (the size of
    its set) and ``component_id``, the smallest ``doc_id`` of its group.
    Texts with equal sets meet once.  A text that is NULL or has no words has
    an empty set and is linked with nothing, not even a copy of itself.  A
    NULL id is passed over unless the group has no other; repeated rows are
    documents of their own.
    """
    rows, crowded = sketched(docs, width, keep)
    firsts = saved(rows.where("n > 0").groupBy("digest").agg(F.min("row_id").alias("id"), F.min("row.doc_id").alias("first")), "sets")
    with working_tables() as kept:
        groups = components(links(rows.withColumnRenamed("row_id", "id"), firsts.select("id"), crowded, width, share)).withColumnRenamed("node", "id")
        labelled = kept(saved(firsts.join(groups, "id", "left").withColumn("label", F.coalesce("label", "id")), "groups"))
    least = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    found = labelled.join(least, "label").select("digest", "component_id")
    own = F.when(F.col("n") == 0, F.col("row.doc_id")).otherwise(F.col("component_id"))
    return (rows.select("row", "row_id", "digest", "n").join(found, "digest", "left")
            .select("row", "row_id", F.col("n").alias("n_shingles"), own.alias("component_id")))
