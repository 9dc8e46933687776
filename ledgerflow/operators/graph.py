"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

#: The tables saved so far, with their folders, since the innermost ``working_tables`` began.
SAVED: ContextVar[list[tuple[DataFrame, str]] | None] = ContextVar("saved", default=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and return the written table.

    Later stages read the files instead of computing the rows again, also
    after an executor is lost, and see one fixed set of rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    if SAVED.get() is not None:
        SAVED.get().append((table, path))
    return table


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Tables that are ``saved`` inside are deleted at the end, but for those passed to the function given.

    A result that still reads a table must be saved itself, or keep that table.
    """
    outer, made, kept = SAVED.get(), [], []

    def keep(table: DataFrame) -> DataFrame:
        kept.append(table)
        return table

    before = SAVED.set(made)
    try:
        yield keep
    finally:
        SAVED.reset(before)
        for table, path in made:
            if not any(table is k for k in kept):
                spark = table.sparkSession
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            elif outer is not None:
                outer.append((table, path))


def components(pairs: DataFrame) -> DataFrame:
    """Connected components of the graph whose edges are ``pairs`` (``a``, ``b``).

    Returns ``node`` and ``label``, the smallest node reachable.  Every round
    takes the smallest label among the neighbours and then the label of that
    label, so the distance covered doubles; edges and labels stay in Spark.
    """
    with working_tables() as keep:
        edges = saved(pairs.select("a", "b").union(pairs.select("b", "a")).distinct(), "edges")
        labels = saved(edges.groupBy(F.col("a").alias("node"))
                       .agg(F.min("b").alias("label")).withColumn("label", F.least("node", "label")), "labels")
        while True:
            near = (edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node"))
                    .agg(F.min("label").alias("near")))
            hooked = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
            up = labels.select(F.col("node").alias("next"), F.col("label").alias("up"))
            moved = saved(hooked.join(up, "next").select("node", F.col("label").alias("old"),
                                                         F.least("next", "up").alias("label")), "labels")
            labels = moved.select("node", "label")
            if moved.where("old != label").isEmpty():
                return keep(moved).select("node", "label")
