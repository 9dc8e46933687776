"""Near-duplicate groups from SimHash fingerprints, found by multi-index hashing."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import whole_row
from ledgerflow.operators.graph import components, saved, working_tables

#: Shingle hashes counted at once, so a very long text needs little memory.
CHUNK = 1 << 17


def simhash(text: str | None, width: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint of one text, as a signed integer.

    Words are split at ASCII white space after lower-casing A-Z.  A bit is set
    if more than half of the shingle hashes have it.  Fewer words than
    ``width`` make one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(len(words) - width + 1, 1)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)))) if total > 1 else iter([b" ".join(words)])
    ones = np.zeros(64, np.int64)
    while len(part := np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in islice(shingles, CHUNK)), np.uint64)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct ``fingerprint`` values at most ``distance`` (up to 3) bits apart.

    Each fingerprint is stored under both of its 32-bit halves.  Two that
    differ in at most 3 bits differ in at most one bit of some half, so each
    also looks up its halves with one bit set that it lacks: whichever of the
    two lacks the bit finds the other.  The full distance is then checked.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two segments with one-bit balls cover distances up to 3")
    halves = prints.select("fingerprint", F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32))).alias("half", "value"))
    ball = F.expr("concat(array(value), transform(filter(sequence(0, 31), i -> (shiftright(value, i) & 1) = 0),"
                  " i -> value | shiftleft(1L, i)))")
    probes = halves.select(F.col("fingerprint").alias("other"), "half", F.explode(ball).alias("value"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return (probes.join(halves, ["half", "value"]).where((apart <= distance) & (F.col("fingerprint") != F.col("other")))
            .select(F.least("fingerprint", "other").alias("a"), F.greatest("fingerprint", "other").alias("b")))


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Group the documents whose fingerprints are chained by at most ``distance`` differing bits.

    Returns one row per input row: ``row`` (a struct of the input columns in
    ``keep``, by default all), ``row_id`` (unique), ``fingerprint``, ``label``
    (names the group) and ``component_id``, the group's smallest ``doc_id``.
    Copies share a fingerprint and meet once; only distinct fingerprints are
    compared.  NULL text counts as empty, empty texts form one group, and a
    NULL id is passed over unless the group has no other.
    """
    @F.pandas_udf("long")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in text], dtype="int64")

    rows = saved(docs.select(whole_row(docs, keep), F.monotonically_increasing_id().alias("row_id"),
                             fingerprint("text").alias("fingerprint")), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("row.doc_id").alias("first"))
    with working_tables() as kept:
        groups = components(links(prints, distance)).withColumnRenamed("node", "fingerprint")
        labelled = kept(saved(prints.join(groups, "fingerprint", "left")
                              .withColumn("label", F.coalesce("label", "fingerprint")), "groups"))
    least = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    return rows.join(labelled.join(least, "label").select("fingerprint", "label", "component_id"), "fingerprint")


def keep_one(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """The input rows without near-duplicates: of each group, the row with the smallest ``doc_id``."""
    rows = near_duplicates(docs, width, distance)
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "row_id")
    kept = rows.groupBy("label").agg(F.min_by("row_id", order).alias("row_id")).select("row_id")
    return rows.join(kept, "row_id", "left_semi").select("row.*")
