"""Loading raw billing-journal files into the month-partitioned journal table.

Files are read with the declared schema (no inference).  Blank text becomes
NULL.  A row missing a required field goes to a quarantine table with the
first missing field as its reason; good rows keep one row per ``journal_id``
(re-sent copies are identical) and gain ``batch_month``.  The de-duplication is
a hash aggregate with map-side partial aggregation, so a journal id repeated in
many files collapses inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import month_start
from ledgerflow.sources.schemas import SCHEMAS
from ledgerflow.sources.sinks import write_snapshot
from ledgerflow.sources.tables import blank_as_null, read_raw

REQUIRED = ("journal_id", "account_id", "ctcr_batch_prog_dt", "logical_acnt", "activity_amt")
JOURNAL_COLUMNS = tuple(f.name for f in SCHEMAS["journal"].fields)


def rejection_reason() -> Column:
    """``'missing <field>'`` for the first required field that is NULL, else NULL."""
    reason = F.lit(None).cast("string")
    for c in reversed(REQUIRED):
        reason = F.when(F.col(c).isNull(), F.lit(f"missing {c}")).otherwise(reason)
    return reason


def split_journal(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with ``batch_month``, bad rows with ``reason``); not yet de-duplicated."""
    checked = blank_as_null(raw).withColumn("reason", rejection_reason())
    good = checked.filter(F.col("reason").isNull()).drop("reason") \
        .withColumn("batch_month", month_start("ctcr_batch_prog_dt"))
    bad = checked.filter(F.col("reason").isNotNull())
    return good, bad


def ingest_journal(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(journal with one row per good ``journal_id``, quarantine)."""
    good, bad = split_journal(raw)
    return good.dropDuplicates(["journal_id"]).select(*JOURNAL_COLUMNS, "batch_month"), bad


def ingest_billing_journal(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Load ``<base>/journal.parquet`` as new snapshots of ``<out>/journal`` (by batch month) and ``<out>/quarantine``.

    Reloading the same files writes the same tables as another version.
    Returns the written journal, read back.
    """
    journal, quarantine = ingest_journal(read_raw(spark, base, "journal"))
    path = write_snapshot(journal, out, "journal", partition_by=["batch_month"])
    write_snapshot(quarantine, out, "quarantine")
    return spark.read.parquet(path).select(*JOURNAL_COLUMNS, "batch_month")
