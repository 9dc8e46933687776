"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Running totals are cut into this many pieces a group, so no task sees a whole group.
PIECES = 1024


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Jobs run inside see ``value`` as the session's setting ``name``."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs run inside hand Python ``rows`` rows at a time, so what it makes of long texts stays small."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    with setting(spark, name, str(min(rows, before) if before > 0 else rows)):
        yield


def whole_row(docs: DataFrame, keep: list[str] | None = None) -> Column:
    """The columns in ``keep``, by default all, as one struct named ``row``; names may hold dots."""
    return F.struct(*(F.col("`" + c.replace("`", "``") + "`") for c in keep or docs.columns)).alias("row")


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_start(df: DataFrame, group: str, order: list[str], value: Column, name: str, few: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by a hash of ``order``, then by ``order`` itself, so a
    group that holds a third of all rows is still summed in ``PIECES`` parts:
    each part's total first, then the rows within a part.  With ``few`` groups
    the totals are broadcast, so wide rows are dealt out only once.
    """
    rows = df.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(PIECES))).withColumn("_value", value)
    ahead = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(group, "_piece").agg(F.sum("_value").alias("_total"))
             .select(F.col(group).alias("_group"), F.col("_piece").alias("_part"),
                     F.coalesce(F.sum("_total").over(ahead), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = (rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
              .join(F.broadcast(parts) if few else parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_piece") == F.col("_part"))))
    return joined.select(*df.columns, (F.col("_before") + F.col("_within")).alias(name))
