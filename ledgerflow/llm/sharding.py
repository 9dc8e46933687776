"""Divide a corpus into shards by vector bin packing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import whole_row, with_start, word_count
from ledgerflow.operators.graph import saved

#: Groups below this fraction of the corpus travel in this many bundles.
BUNDLES = 4096
#: What bytes, words and rows count for in the dot product: loading a shard takes time by its bytes.
WEIGHTS = np.array([4, 1, 1])
#: A group larger than a shard is cut into this many parts.
PARTS = 64


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item: largest first, to the highest dot product with the capacity left.

    ``sizes`` has a row per item and a column each for bytes, words and rows,
    weighed by ``WEIGHTS``.  Each is scaled by its total, so a shard's capacity
    is 1/shards in each.
    """
    scaled = sizes / np.maximum(sizes.sum(0), 1)
    left = np.full((shards, sizes.shape[1]), 1 / shards)
    out = np.zeros(len(sizes), int)
    for i in np.argsort(-scaled.max(1), kind="stable"):
        out[i] = np.argmax(left @ (scaled[i] * WEIGHTS))
        left[out[i]] -= scaled[i]
    return out


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every document to one of ``shards`` shards, balancing bytes, words and rows.

    Returns every input row with all its columns, ``shard`` and ``slot`` (0, 1,
    ... within the shard), which replace columns of these names.  Repeated
    rows are placed each.
    Documents with equal text form a group and stay together, unless the
    group is larger than a shard; then its rows are spread by a hash of their
    id.  NULL text counts as empty.

    Groups of at least 1/``BUNDLES`` of the corpus in some dimension -- at
    most 3 x ``BUNDLES`` of them -- are packed one by one; the smaller ones
    are bundled by hash first, so packing sees a bounded number of items
    however large the corpus is.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    keyed = docs.select(whole_row(docs), "doc_id", "text", F.xxhash64(text).alias("_hash"), F.crc32(text.cast("binary")).alias("_crc"))
    rows = saved(keyed.select("doc_id", "_hash", "_crc", (F.octet_length(text) + 1).cast("long").alias("size"),
                              word_count(text).alias("words")), "sizes")
    dims = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("n")]
    total = rows.agg(*dims).first()
    wide = rows.groupBy("_hash", "_crc").agg(*dims).where(
        (F.col("size") * shards > (total["size"] or 0)) | (F.col("n") * shards > total["n"]))
    wide = saved(wide.select("_hash", "_crc", F.lit(True).alias("_split")), "wide")  # fewer than 2 x shards rows
    part = F.when(F.col("_split"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(0)
    keys = ["_hash", "_crc", "_part"]

    def parted(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(wide), keys[:2], "left").withColumn("_part", part)

    groups = saved(parted(rows).groupBy(*keys).agg(*dims), "groups")
    large = F.greatest(*(F.col(c) / F.lit(max(total[c] or 0, 1)) for c in ("size", "words", "n"))) >= 1 / BUNDLES
    bundle = F.pmod("_hash", F.lit(BUNDLES))
    alone = groups.where(large).select(*keys, "size", "words", "n").toPandas()
    bundles = groups.where(~large).groupBy(bundle.alias("bundle")).agg(*dims).toPandas()
    alone, bundles = alone.sort_values(keys), bundles.sort_values("bundle")
    sizes = np.concatenate([t[["size", "words", "n"]].to_numpy(float).reshape(-1, 3) for t in (alone, bundles)])
    shard = pack(sizes, shards)
    own = spark.createDataFrame([(*map(int, k), int(s)) for k, s in zip(alone[keys].to_numpy(), shard)],
                                "_hash long, _crc long, _part long, _own int")
    shared = spark.createDataFrame([(int(b), int(s)) for b, s in zip(bundles["bundle"], shard[len(alone):])],
                                   "_bundle long, _shared int")
    placed = (parted(keyed).join(F.broadcast(own), keys, "left").withColumn("_bundle", bundle)
              .join(F.broadcast(shared), "_bundle", "left")
              .select("row", "doc_id", "_hash", "_crc", F.coalesce("_own", "_shared").alias("shard")))
    placed = with_start(placed, "shard", ["doc_id", "_hash", "_crc"], F.lit(1).cast("long"), "slot", few=True)
    return placed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")), "shard", "slot")
