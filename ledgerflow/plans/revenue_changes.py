"""Corrections to recognised and scheduled revenue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import day_after, month_start, ntz, side_amount
from ledgerflow.plans.allocation import allocate_transaction_price
from ledgerflow.plans.subledger import live, live_entries

MONEY_TOTAL = "decimal(29,4)"


def revenue_true_up_entries(t: Mapping[str, DataFrame], through: str | dt.date = "2025-02-28", book: str = "STD") -> DataFrame:
    """Balanced entries that bring each item's recognised revenue to what its schedule asks for by ``through``.

    Too little revenue is credited to sales and debited to deferred revenue;
    too much goes the other way.  Posted in that period, the entries leave
    nothing to correct.
    """
    end = ntz(day_after(through))
    items = t["revenue_items"].filter(live("sxrowdeleted") & (F.col("sxstatus") == F.lit("A")) & (F.upper(F.rtrim("book_code")) == F.lit(book))) \
        .select(F.col("sxid").alias("sxrevitemid")).distinct()
    due = t["schedule_lines"].filter(
        live("sxrowdeleted", "forecast_rowdeleted") & (F.col("forecast_status") == F.lit("A")) & (F.col("sxrecognitiondate") < end)
    ).select(F.col("sxrevenueitemid").alias("sxrevitemid"), F.col("sxtrxamount").alias("amount"))
    # A credit is revenue; taking it from what is due leaves the difference.
    recognised = live_entries(t["subledger_entries"]).filter(
        (F.upper(F.rtrim("book_code")) == F.lit(book)) & (F.upper(F.rtrim("acct_type_code")) == F.lit("SALES")) & (F.col("period_enddate") < end)
    ).select("sxrevitemid", side_amount("sxtransactionalamt", F.upper(F.rtrim("sxtype"))).alias("amount"))
    short = due.unionByName(recognised).groupBy("sxrevitemid").agg(F.sum("amount").alias("short")).filter("short <> 0").join(items, "sxrevitemid", "left_semi")
    more = F.col("short") > 0
    sides = F.explode(F.array(*(F.struct(F.lit(account).alias("acct_type_code"), F.when(more, up).otherwise(down).alias("sxtype"))
                                for account, up, down in (("SALES", "C", "D"), ("DR", "D", "C")))))
    return short.select("sxrevitemid", sides.alias("side"), "short").select("sxrevitemid", "side.*", F.abs("short").cast(MONEY_TOTAL).alias("amount"))


def reallocated_revenue_schedule(t: Mapping[str, DataFrame]) -> DataFrame:
    """The open schedule of each item by month, with its newly allocated price spread in proportion.

    Revenue through each month is rounded to cents and a month gets what that
    adds, so the months of an item add up to its price.
    """
    price = F.max(F.struct("sxbundleid", "allocated")).alias("price")
    prices = allocate_transaction_price(t).groupBy("sxrevitemid").agg(price).select("sxrevitemid", "price.*")
    since = t["allocation_lines"].filter(
        live("sxrowdeleted", "bundle_rowdeleted") & (F.col("sxstatus") == F.lit("A")) & (F.col("bundle_status") == F.lit("A"))
    ).groupBy("sxbundleid", "sxrevitemid").agg(F.min(F.to_date("sxallocdate")).alias("since"))
    lines = t["schedule_lines"].filter(live("sxrowdeleted", "forecast_rowdeleted") & (F.col("forecast_status") == F.lit("A"))).select(
        F.col("sxrevenueitemid").alias("sxrevitemid"), "sxrecognitiondate", "sxtrxamount")
    months = prices.join(since, ["sxbundleid", "sxrevitemid"]).join(lines, "sxrevitemid").filter(F.to_date("sxrecognitiondate") >= F.col("since")).groupBy(
        "sxrevitemid", "sxbundleid", "allocated", month_start("sxrecognitiondate").alias("revenue_month")).agg(F.sum("sxtrxamount").alias("scheduled"))
    item = Window.partitionBy("sxrevitemid")
    upto = item.orderBy("revenue_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    units = lambda column: (column * 10_000).cast("decimal(19,0)")
    months = months.withColumns({"total": units(F.sum("scheduled").over(item)), "through": units(F.sum("scheduled").over(upto)),
                                 "last": F.max("revenue_month").over(item)}).filter("total <> 0")
    # Whole numbers find halves exactly: allocated x through / total in cents is (ten-thousandths x through) / (100 x total).
    part = units(F.col("allocated")) * F.col("through")
    cents = F.call_function("div", (F.abs(part) * 2 + 100 * F.abs("total")).cast("decimal(38,0)"), (200 * F.abs("total")).cast("decimal(38,0)"))
    rounded = (cents.cast("decimal(19,0)") / 100).cast(MONEY_TOTAL) * (F.signum(part) * F.signum("total")).cast("int")
    months = months.withColumn("upto", F.when(F.col("revenue_month") == F.col("last"), F.col("allocated")).otherwise(rounded).cast(MONEY_TOTAL))
    before = F.coalesce(F.lag("upto").over(item.orderBy("revenue_month")), F.lit(0))
    return months.withColumn("reallocated", (F.col("upto") - before).cast(MONEY_TOTAL)).select(
        "sxrevitemid", "sxbundleid", "revenue_month", F.col("scheduled").cast(MONEY_TOTAL).alias("scheduled"), "reallocated",
        (F.col("reallocated") - F.col("scheduled")).cast(MONEY_TOTAL).alias("change"))
