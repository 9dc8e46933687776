"""The month-end close: one entry point that runs the month's report set and
writes each output as a new snapshot version.

Order: the journal quality gate, the GL journal extract for the month's batch
days, the invoice detail of files loaded in the month, the two deferred-revenue
extracts for the period before the next month, revenue by period for the
month, and the contract position through the month.  Each report is written
once and counted from what was written, so the summary reflects the files.
"""

from __future__ import annotations

import calendar
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerflow.functions import parse_month
from ledgerflow.plans import gl, invoices, journal, subledger
from ledgerflow.sources import Tables
from ledgerflow.sources.sinks import write_snapshot

SUMMARY = StructType([StructField("report", StringType()), StructField("rows", LongType()),
                      StructField("path", StringType())])


def month_end_reports(t: Tables, month: str) -> dict[str, DataFrame]:
    """The month's reports, by output name (not yet written)."""
    y, m = parse_month(month)
    last = calendar.monthrange(y, m)[1]
    ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
    next_month_day = f"{ny:04d}-{nm:02d}-01"
    return {
        "journal_validation": journal.journal_validation_report(t),
        "gl_journal_extract": gl.gl_journal_extract(t, f"{y:04d}-{m:02d}-01", f"{y:04d}-{m:02d}-{last:02d}",
                                                    as_of=next_month_day),
        "invoice_detail": invoices.invoice_detail_for_month(t, f"{y:04d}-{m:02d}"),
        "deferred_revenue_billing": subledger.deferred_revenue_billing_entries(t, next_month_day),
        "deferred_revenue_release": subledger.deferred_revenue_release_entries(t, next_month_day),
        "revenue_by_period": subledger.revenue_by_period(t, y, m),
        "asset_liability_position": subledger.asset_liability_position(t, y, m),
    }


def month_end_close_run(spark: SparkSession, base: str, out: str, month: str = "2024-10",
                        version: str | None = None) -> DataFrame:
    """Run and write the month-end set; returns one row per report: name, rows written, path."""
    version = version or uuid.uuid4().hex
    t = Tables(spark, base)
    rows = []
    for name, df in month_end_reports(t, month).items():
        path = write_snapshot(df, out, name, version=version)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, SUMMARY).orderBy(F.col("report"))
