"""The remote sales database, read over JDBC, and the landed snapshot the
contract audits read.

:func:`read_remote_sales` splits the read into ``num_partitions`` parallel
range queries on a numeric column, so no single task pulls the whole feed,
and lets the database evaluate the pushed-down filters and column list.
:func:`land_sales_snapshot` writes the feed partitioned by source system and
creation month, which the audits prune on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.schemas import SCHEMAS
from ledgerflow.sources.sinks import write_snapshot
from ledgerflow.sources.tables import blank_as_null


def id_bounds(spark: SparkSession, url: str, table: str, column: str,
              properties: dict[str, str] | None = None) -> tuple[int, int]:
    """The smallest and largest ``column`` of the remote table, asked of the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    lo, hi = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return int(lo or 0), int(hi or 0)


def range_predicates(column: str, low: int, high: int, parts: int) -> list[str]:
    """``parts`` conditions that cut ids from ``low`` to ``high`` evenly; the outer ones are open, the first takes NULLs."""
    cuts = sorted({low + (high - low + 1) * i // parts for i in range(1, parts)} - {low})
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]


def read_remote_sales(spark: SparkSession, url: str, table: str, partition_column: str = "id",
                      bounds: tuple[int, int] | None = None, num_partitions: int = 64,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """The sales feed table over JDBC, cast to the declared schema, blank text as NULL.

    ``bounds`` is the id range to divide; without it the database is asked.
    """
    low, high = bounds or id_bounds(spark, url, table, partition_column, properties)
    df = spark.read.jdbc(url, table, predicates=range_predicates(partition_column, low, high, num_partitions),
                         properties=dict(properties or {}))
    schema = SCHEMAS["sales_txns"]
    return blank_as_null(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))


def land_sales_snapshot(feed: DataFrame, root: str, version: str | None = None) -> str:
    """Write the feed under ``<root>/sales_txns/v=<version>`` by source system and month."""
    landed = feed.withColumn("created_month", F.date_format("created_date", "yyyy-MM"))
    return write_snapshot(landed, root, "sales_txns", partition_by=["source_system", "created_month"],
                          version=version)
