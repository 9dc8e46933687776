"""Judge URLs by listed hosts and path prefixes, with a blocked Bloom filter before the exact join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits set for a key, all in one block of 512 bits, so a lookup touches one cache line.
BITS = 8
#: Largest filter, in bytes.  Beyond it more keys only let more false hits through to the join.
MAX_BYTES = 64 << 20


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def places(hashed: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each 64-bit hash and its bits there, as eight 64-bit words."""
    h = hashed.view(np.uint64)
    block = (h >> np.uint64(32)) % np.uint64(blocks)
    words = np.zeros((len(h), 8), np.uint64)
    step = h * np.uint64(0x9E3779B97F4A7C15)
    for k in range(BITS):
        bit = (step >> np.uint64(7 * k)) & np.uint64(511)
        words[np.arange(len(h)), bit >> np.uint64(6)] |= np.uint64(1) << (bit & np.uint64(63))
    return block.astype(np.int64), words


def build_filter(keys: DataFrame) -> np.ndarray:
    """Blocked Bloom filter, a row of eight words a block, of the 64-bit ``key`` column: about 16 bits a key."""
    blocks = int(min(max(keys.count() // 32, 1), MAX_BYTES // 64))

    def fill(batches):
        part = np.zeros((blocks, 8), np.uint64)
        for batch in batches:
            block, words = places(batch["key"].to_numpy(np.int64), blocks)
            np.bitwise_or.at(part, block, words)
        used = np.flatnonzero(part.any(1))
        yield pd.DataFrame({"block": used} | {f"w{i}": part[used, i].view(np.int64) for i in range(8)})

    parts = keys.select("key").mapInPandas(fill, "block long, " + ", ".join(f"w{i} long" for i in range(8)))
    rows = parts.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(8))).toPandas()
    out = np.zeros((blocks, 8), np.uint64)
    out[rows["block"].to_numpy(np.int64)] = rows.drop(columns="block").to_numpy(np.int64).view(np.uint64)
    return out


def longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that fits each distinct (``host``, ``path``) of ``urls``, with ``rule`` and ``verdict``; none, no row.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains, if the path starts with the rule's; the longest host and
    path together win.  Every listed (host ending, path beginning) that an
    address could match is looked up in the filter, and only its possible
    hits go to the exact join, which removes the false ones.  A rule listed
    twice with both verdicts blocks.
    """
    spark = urls.sparkSession
    listed = (rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .withColumn("key", F.xxhash64("host", "path")))
    shared = spark.sparkContext.broadcast(build_filter(listed))
    lengths = sorted(r[0] for r in listed.select(F.length("path")).distinct().collect())  # as many as path lengths
    deepest = listed.agg(F.max(F.size(F.split("host", r"\.", -1)))).first()[0] or 1

    @F.pandas_udf("boolean")
    def listed_maybe(key: pd.Series) -> pd.Series:
        table = shared.value
        block, words = places(key.to_numpy(np.int64), len(table))
        return pd.Series(((table[block] & words) == words).all(1))

    labels = F.split("host", r"\.", -1)
    # No listed host has more labels than the deepest, so longer endings match none.
    endings = F.transform(F.sequence(F.greatest(F.size(labels) - deepest + 1, F.lit(1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    long_enough = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    tried = (urls.select("host", "path").distinct()
             .withColumn("ending", F.explode(endings)).withColumn("n", F.explode(long_enough))
             .select("host", "path", "ending", F.expr("left(path, n)").alias("beginning"))
             .withColumn("key", F.xxhash64("ending", "beginning")).where(listed_maybe("key")))
    exact = listed.select(F.col("host").alias("ending"), F.col("path").alias("beginning"), "verdict")
    best = F.struct(F.length("ending") + F.length("beginning"), F.concat("ending", "beginning").alias("rule"), "verdict")
    return (tried.join(exact, ["ending", "beginning"]).groupBy("host", "path").agg(F.max(best).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str]) -> DataFrame:
    """Allow or block every ``pages.url``; an address that no rule lists is allowed.

    Returns one row per page: ``row`` (a struct of the columns in ``keep``),
    ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``.  A NULL
    URL or one without ``://`` has an empty host and path.
    """
    rows = pages.select(F.struct(*keep).alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = longest_rule(rows, rules)
    return rows.join(found, ["host", "path"], "left").select(
        "row", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
