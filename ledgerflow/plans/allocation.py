"""Allocation reports: bundle validity intervals, amounts to allocate and the
attribution of revenue schedule lines to allocation periods.

An order group's allocation bundles are sequenced by bundle id; each bundle is
valid from its allocation day to the day before the next bundle's.  The
sequencing window is partitioned by order group, so all orders run in one job
and the result equals the union of single-order runs; the window sees one row
per bundle, never the bundle's lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import or_empty, parse_day, ymd_text
from ledgerflow.plans.subledger import live, live_journal_entries, with_period_label

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(29,4)"


def allocation_intervals(t: Mapping[str, DataFrame], as_of="2025-06-30",
                         order_code: str | None = None) -> DataFrame:
    """Validity interval of each active bundle of each order group.

    Bundles are the distinct (bundle id, allocation day, option) of active,
    live lines of active, live bundles.  Intervals with ``begin >= end`` (same
    day or one day apart) are dropped after sequencing, so they still end the
    bundle before them.
    """
    lines = t["allocation_lines"]
    if order_code is not None:
        lines = lines.filter(F.col("order_group_code") == F.lit(order_code))
    bundles = lines.filter(
        (F.col("sxstatus") == F.lit("A")) & (F.col("bundle_status") == F.lit("A"))
        & live("sxrowdeleted", "bundle_rowdeleted")
    ).select("order_group_code", "sxbundleid", F.to_date("sxallocdate").alias("alloc_day"),
             "sxallocoption").distinct()
    seq = Window.partitionBy("order_group_code").orderBy("sxbundleid", "alloc_day", "sxallocoption")
    end = F.coalesce(F.date_sub(F.lead("alloc_day").over(seq), 1), F.lit(parse_day(as_of)))
    spans = bundles.select("order_group_code", "sxbundleid", F.col("alloc_day").alias("alloc_begin"),
                           end.alias("alloc_end"), "sxallocoption")
    return spans.filter(F.col("alloc_begin") < F.col("alloc_end"))


def remaining_pct() -> Column:
    """0 when excluded, else the remaining percentage (NULL means 100)."""
    return F.when(F.col("sxexcluded") == F.lit("Y"), F.lit(0)) \
        .otherwise(F.coalesce(F.col("sxremainingpct"), F.lit(100))).cast("decimal(9,4)")


def amount_to_allocate() -> Column:
    """0 when excluded, else original x remaining % / 100, rounded half away from zero to cents."""
    pct = F.coalesce(F.col("sxremainingpct"), F.lit(100).cast("decimal(9,4)"))
    amount = F.round(F.col("sxorigamount") * pct / F.lit(100), 2)
    return F.when(F.col("sxexcluded") == F.lit("Y"), F.lit(0)).otherwise(amount).cast(MONEY)


def allocation_amounts(t: Mapping[str, DataFrame]) -> DataFrame:
    """Amount left to allocate for each live allocation line."""
    lines = t["allocation_lines"].filter(live("sxrowdeleted"))
    return lines.select("sxbundleid", "sxrevitemid", "sxorigamount",
                        remaining_pct().alias("remaining_pct"),
                        amount_to_allocate().alias("amount_to_allocate"))


def allocate_transaction_price(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each active bundle's price shared out to its lines in proportion to their remaining fair value.

    Shares are rounded to cents in whole numbers, halves away from zero; what
    rounding leaves of the price goes to the line with the greatest weight.  A
    bundle without any fair value keeps each line's own amount.
    """
    lines = t["allocation_lines"].filter(
        live("sxrowdeleted", "bundle_rowdeleted") & (F.col("sxstatus") == F.lit("A")) & (F.col("bundle_status") == F.lit("A")))
    # Fair value and percentage both have four places.
    weight = F.greatest(F.coalesce(F.col("sxfmv") * remaining_pct() * 100_000_000, F.lit(0)), F.lit(0)).cast("decimal(28,0)")
    bundle = Window.partitionBy("sxbundleid")
    shared = lines.select("sxbundleid", "sxrevitemid", "sxallocamount", amount_to_allocate().alias("own"), weight.alias("weight")) \
        .withColumn("pool", F.sum(F.col("own") * 100).over(bundle).cast("decimal(18,0)")) \
        .withColumn("total", F.sum("weight").over(bundle).cast("decimal(28,0)"))
    cents = F.expr("(cast(abs(pool) * weight as decimal(37,0)) * 2 + total) div (2 * total)") * F.signum("pool").cast("int")
    shared = shared.withColumn("cents", F.when(F.col("total") > 0, cents))
    left = F.col("pool") - F.sum("cents").over(bundle)
    first = F.row_number().over(bundle.orderBy(F.desc("weight"), "sxrevitemid")) == 1
    allocated = F.when(F.col("total") > 0, (F.col("cents") + F.when(first, left).otherwise(F.lit(0))) / 100).otherwise(F.col("own"))
    return shared.withColumn("allocated", allocated.cast(MONEY)).select(
        "sxbundleid", "sxrevitemid", F.col("own").alias("amount_to_allocate"), "allocated",
        (F.col("allocated") - F.col("sxallocamount")).cast(MONEY).alias("change"))


def bundle_allocation_totals(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per bundle: original, fair-value, allocated and to-allocate totals."""
    lines = t["allocation_lines"].filter(live("sxrowdeleted", "bundle_rowdeleted"))
    agg = lines.groupBy("sxbundleid").agg(
        F.min("order_group_code").alias("order_group_code"),
        F.count(F.lit(1)).alias("items"),
        F.sum("sxorigamount").alias("_orig"),
        F.sum("sxfmv").alias("_fmv"),
        F.sum("sxallocamount").alias("_alloc"),
        F.sum(amount_to_allocate()).alias("_to"),
    )
    return agg.select(
        "sxbundleid", "order_group_code", "items",
        F.col("_orig").cast(MONEY_TOTAL).alias("orig"),
        F.col("_fmv").cast(MONEY_TOTAL).alias("fmv"),
        F.col("_alloc").cast(MONEY_TOTAL).alias("allocated"),
        F.col("_to").cast(MONEY_TOTAL).alias("to_allocate"),
        (F.col("_alloc") - F.col("_to")).cast(MONEY_TOTAL).alias("difference"),
    )


def allocation_detail(t: Mapping[str, DataFrame], as_of="2025-06-30",
                      order_code: str | None = None) -> DataFrame:
    """Schedule lines of each order's items attributed to each allocation period.

    ``order_code=None`` runs every order group at once.  Rows: kept interval x
    live line of that bundle (any status) whose item is a live parent item (no
    ``.`` in its code) x its live schedule lines of live forecasts, with the
    JE left-joined for the label.  ``forecast_amount`` is the line amount when
    its recognition day (unposted) or JE day (posted) lies in the interval,
    else 0.  Rows equal in every column collapse.
    """
    intervals = allocation_intervals(t, as_of, order_code)
    lines = t["allocation_lines"].filter(live("sxrowdeleted"))
    if order_code is not None:
        lines = lines.filter(F.col("order_group_code") == F.lit(order_code))
    items = t["revenue_items"].filter(live("sxrowdeleted") & (F.instr(F.col("sxcode"), ".") == 0))
    sched = t["schedule_lines"].filter(live("forecast_rowdeleted", "sxrowdeleted"))
    labelled = with_period_label(sched, live_journal_entries(t["subledger_entries"]))

    alloc = lines.select(
        "order_group_code", "sxbundleid", "sxrevitemid", "sxexcluded", "sxorigamount",
        "sxremainingpct", "sxtermindays", "sxfmv", "sxallocamount",
        F.col("sxtrxamount").alias("alloc_trxamount"),
    ).join(intervals, ["order_group_code", "sxbundleid"])
    item_cols = items.select(
        F.col("sxid").alias("sxrevitemid"), "sxcode", "sxsource", "billingaccount", "svitemid",
        "svorderid", "chargetype", "udac", "printcode", "directoryissuenumber",
        F.col("sxtermindays").alias("item_termindays"), "producttype", "accounttype",
        F.col("sxstatus").alias("item_status"), "sxtrxoriginalamount", "sxsspunitamount")
    sched_cols = labelled.select(
        F.col("sxrevenueitemid").alias("sxrevitemid"), "forecast_startdate", "forecast_enddate",
        "sxrecognitiondate", "sxactualdate", F.col("sxtrxamount").alias("line_amount"),
        F.col("sxstatus").alias("line_status"), "label", "je_day")
    joined = alloc.join(item_cols, "sxrevitemid").join(sched_cols, "sxrevitemid")

    begin = ymd_text("alloc_begin")
    end = ymd_text("alloc_end")
    rec_day = ymd_text("sxrecognitiondate")
    je_day = ymd_text("je_day")
    in_unposted = F.col("sxactualdate").isNull() & (rec_day >= begin) & (rec_day <= end)
    in_posted = F.col("sxactualdate").isNotNull() & (je_day >= begin) & (je_day <= end)
    forecast_amount = F.when(in_unposted | in_posted, F.col("line_amount")).otherwise(F.lit(0))

    out = joined.select(
        "order_group_code", "sxbundleid",
        begin.alias("alloc_begin"), end.alias("alloc_end"), "sxallocoption",
        "sxcode", "sxsource", "billingaccount",
        or_empty("svitemid").alias("svitemid"), or_empty("svorderid").alias("svorderid"),
        "chargetype", or_empty("udac").alias("udac"), or_empty("printcode").alias("printcode"),
        F.coalesce(F.col("directoryissuenumber"), F.lit(0)).cast("int").alias("directoryissuenumber"),
        F.col("item_termindays").cast("int").alias("pob_term_in_days"),
        ymd_text("forecast_startdate").alias("start_date"),
        ymd_text("forecast_enddate").alias("end_date"),
        or_empty("producttype").alias("producttype"), "accounttype",
        F.col("item_status").alias("sxstatus"),
        F.col("sxtrxoriginalamount").cast(MONEY).alias("pob_original_amount"),
        F.col("sxsspunitamount").cast(MONEY).alias("sxsspunitamount"),
        "sxexcluded", F.col("sxorigamount").cast(MONEY).alias("sxorigamount"),
        remaining_pct().alias("remaining_pct"),
        F.col("sxtermindays").cast("int").alias("sxtermindays"),
        F.col("sxfmv").cast(MONEY).alias("sxfmv"),
        amount_to_allocate().alias("amount_to_allocate"),
        F.col("sxallocamount").cast(MONEY).alias("sxallocamount"),
        F.col("alloc_trxamount").cast(MONEY).alias("sxtrxamount"),
        rec_day.alias("old_recognition_date"),
        F.col("label").alias("recognition_label"),
        forecast_amount.cast(MONEY).alias("forecast_amount"),
        F.col("line_status").alias("forecast_status"),
    )
    return out.distinct()
