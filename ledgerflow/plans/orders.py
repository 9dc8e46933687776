"""Reports that follow orders and accounts across tables: customers behind
linked orders, revenue schedules of obligations, booking-to-revenue
reconciliation, receivables ageing and sales outside the market range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import day_after, ntz, signed_amount
from ledgerflow.operators.graph import components
from ledgerflow.plans.subledger import live, live_entries
from ledgerflow.sources.tables import rows_where

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(29,4)"


def linked_customer_orders(t: Mapping[str, DataFrame]) -> DataFrame:
    """Order groups joined by shared billing accounts, directly or through other orders.

    Each order group is linked to the smallest one of every account it
    carries, so an account with very many orders adds one link for each, not
    one for each pair.
    """
    account = F.upper(F.rtrim("billingaccount"))
    items = t["revenue_items"].filter(
        live("sxrowdeleted", "order_group_rowdeleted") & (F.col("order_group_status") == F.lit("A"))).select(
        "order_group_id", F.nullif(account, F.lit("")).alias("account")).distinct()
    carried = items.filter(F.col("account").isNotNull())
    first = carried.groupBy("account").agg(F.min("order_group_id").alias("a"))
    groups = components(carried.join(first, "account").select("a", F.col("order_group_id").alias("b")))
    orders = items.groupBy("order_group_id").agg(F.count("account").alias("accounts")) \
        .join(groups.withColumnRenamed("node", "order_group_id"), "order_group_id", "left") \
        .withColumn("customer_group", F.coalesce("label", "order_group_id"))
    sizes = orders.groupBy("customer_group").agg(F.count(F.lit(1)).alias("order_groups"))
    return orders.join(sizes, "customer_group").select("order_group_id", "customer_group", "order_groups", "accounts")


def dated_obligations(t: Mapping[str, DataFrame]) -> DataFrame:
    """Completed obligations with their term, and in ``reason`` what is wrong with its dates, if anything."""
    def day(name: str):
        return F.when(F.col(name).rlike("^[0-9]{8}$"), F.expr(f"try_to_date({name}, 'yyyyMMdd')"))

    pobs = t["obligations"].filter((F.col("status") == F.lit("C")) & ~F.col("exclude_n").eqNullSafe(F.lit("Y")))
    reason = F.when(F.col("pob_revenuestart").isNull() | F.col("pob_revenueend").isNull(), "missing date") \
        .when(F.col("start").isNull() | F.col("end").isNull(), "impossible date") \
        .when(F.col("start") > F.col("end"), "start after end")
    return pobs.select("id", "pob_transactionamount", "pob_revenuestart", "pob_revenueend",
                       day("pob_revenuestart").alias("start"), day("pob_revenueend").alias("end")).withColumn("reason", reason)


def obligation_revenue_schedule(t: Mapping[str, DataFrame]) -> DataFrame:
    """Straight-line revenue of each completed obligation by calendar month.

    A month gets the rounded revenue through its end less that through the
    previous month's, so the months add up to the obligation's amount.
    Obligations with unusable dates are left to :func:`quarantined_obligations`.
    """
    month_end = F.least(F.last_day("revenue_month"), "end")
    months = dated_obligations(t).filter(F.col("reason").isNull()).withColumn(
        "revenue_month", F.explode(F.expr("sequence(trunc(start, 'MM'), trunc(end, 'MM'), interval 1 month)")))
    # In ten-thousandths, so that halves are found exactly.
    units = (F.abs("pob_transactionamount") * 10_000).cast("decimal(23,0)")
    term = F.datediff("end", "start") + 1

    def through(last):
        """Revenue through the day ``last``, in cents, halves away from zero."""
        days = F.datediff(last, "start") + 1
        return months_div(2 * units * days + 100 * term, 200 * term)

    def months_div(a, b):
        return F.call_function("div", a.cast("decimal(38,0)"), b.cast("decimal(38,0)"))

    def revenue(last):
        rounded = (through(last).cast("decimal(19,0)") / 100).cast(MONEY) * F.signum("pob_transactionamount").cast("int")
        return F.when(last < F.col("start"), F.lit(0)).when(last == F.col("end"), F.col("pob_transactionamount")) \
            .otherwise(rounded).cast(MONEY)

    before = F.date_sub("revenue_month", 1)
    return months.select(
        "id", "revenue_month", (F.datediff(month_end, F.greatest("revenue_month", "start")) + 1).alias("days"),
        (revenue(month_end) - revenue(before)).cast(MONEY).alias("amount"))


def quarantined_obligations(t: Mapping[str, DataFrame]) -> DataFrame:
    """Completed obligations without a schedule, with the reason."""
    return dated_obligations(t).filter(F.col("reason").isNotNull()).select(
        "id", "pob_transactionamount", "pob_revenuestart", "pob_revenueend", "reason")


def order_revenue_reconciliation(t: Mapping[str, DataFrame], book: str = "STD") -> DataFrame:
    """Amounts booked, invoiced, contracted, recognised and pending of each service order.

    Every source is summed to its order first and the sums are stacked, so no
    row of one source meets the rows of another.
    """
    names = ("booked", "invoiced", "contracted", "recognised", "pending")

    def part(rows: DataFrame, order: str, amount, name: str) -> DataFrame:
        return rows.groupBy(F.col(order).alias("sv_order_id")).agg(F.sum(amount).alias("_sum")).select(
            "sv_order_id", *[(F.col("_sum") if n == name else F.lit(None)).cast(MONEY_TOTAL).alias(n) for n in names])

    lines = t["invoice_lines"]
    loaded = lines.filter(F.col("file_status") == F.lit("LC")).select("file_seq_num").distinct()
    items = t["revenue_items"].filter(live("sxrowdeleted") & (F.upper(F.rtrim("book_code")) == F.lit(book)))
    owners = items.select(F.col("sxid").alias("_item"), "svorderid", F.col("sxstatus").alias("_status")).distinct()
    entries = live_entries(t["subledger_entries"]).filter(
        (F.col("book_code") == F.lit(book)) & (F.col("acct_type_code") == F.lit("SALES")))
    pending = t["schedule_lines"].filter(
        live("sxrowdeleted", "forecast_rowdeleted") & (F.col("sxstatus") == F.lit("P")) & (F.col("forecast_status") == F.lit("A")))
    recognised = F.when(F.col("sxtype") == F.lit("D"), -F.col("sxfunctionalamt")).otherwise(F.col("sxfunctionalamt"))
    parts = (
        part(t["obligations"].filter(F.col("status") == F.lit("C")), "pob_svorderid", "pob_transactionamount", "booked"),
        part(lines.filter(F.col("last_version_ind") == F.lit("Y")).join(loaded, "file_seq_num", "left_semi"),
             "sv_order_id", "line_amt", "invoiced"),
        part(items, "svorderid", "sxtrxoriginalamount", "contracted"),
        part(entries.join(owners, entries.sxrevitemid == owners._item), "svorderid", recognised, "recognised"),
        part(pending.join(owners.filter(F.col("_status") == F.lit("A")), F.col("sxrevenueitemid") == F.col("_item")),
             "svorderid", "sxtrxamount", "pending"),
    )
    stacked = parts[0]
    for more in parts[1:]:
        stacked = stacked.unionByName(more)
    return stacked.filter(F.trim("sv_order_id") != "").groupBy("sv_order_id").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast(MONEY_TOTAL).alias(n) for n in names])


def receivables_ageing(t: Mapping[str, DataFrame], as_of: str = "2025-06-30") -> DataFrame:
    """Open receivables of each billing account by age, credits settling the oldest debits first.

    Lines are summed to the account's days before the running total, so the
    largest account brings its days to a task, not its lines.
    """
    lines = rows_where(
        t, "journal", (F.col("logical_acnt") == F.lit("AR-OPEN")) & (F.col("ctcr_batch_prog_dt") < ntz(day_after(as_of)))).select(
        "journal_id", "account_id", F.to_date("ctcr_batch_prog_dt").alias("day"),
        signed_amount("activity_amt", "cr_dr_ind").alias("amount")).distinct()
    zero = F.lit(0).cast(MONEY_TOTAL)
    days = lines.groupBy("account_id", "day").agg(
        F.sum(F.greatest("amount", zero)).alias("debit"), F.sum(F.greatest(-F.col("amount"), zero)).alias("credit"))
    account = Window.partitionBy("account_id")
    through = F.sum("debit").over(account.orderBy("day"))
    aged = days.withColumn("left", through - F.sum("credit").over(account)).withColumn(
        "open", F.greatest(zero, F.least("debit", "left"))).withColumn("age", F.datediff(F.lit(dt.date.fromisoformat(as_of)), "day"))

    def band(low: int, high: int):
        return F.coalesce(F.sum(F.when(F.col("age").between(low, high), F.col("open"))), zero).cast(MONEY_TOTAL)

    balance = F.sum(F.col("debit") - F.col("credit"))
    return aged.groupBy("account_id").agg(
        balance.cast(MONEY_TOTAL).alias("balance"), band(0, 30).alias("age_0_30"), band(31, 60).alias("age_31_60"),
        band(61, 90).alias("age_61_90"), band(91, 1 << 30).alias("age_over_90"),
        F.least(balance, zero).cast(MONEY_TOTAL).alias("unapplied")).filter(F.col("balance") != 0)


def sales_outside_market_range(t: Mapping[str, DataFrame]) -> DataFrame:
    """Billing sales priced below or above the market range of their item code and directory tier."""
    issues = t["product_schedules"].filter((F.col("isdeleted") == 0) & F.col("directory_tier").isNotNull()).select(
        F.col("directory_code").alias("product_code"), F.col("directory_issue_num").alias("product_issue_num"),
        "directory_tier").distinct()
    prices = t["tier_prices"].filter(F.col("isdeleted") == 0).select(
        "udac", F.col("directory_number").alias("product_code"), F.col("dir_issue").alias("product_issue_num"),
        (F.col("list_price") * 12).cast(MONEY_TOTAL).alias("price"))
    ranges = prices.join(issues, ["product_code", "product_issue_num"]).groupBy("udac", "directory_tier").agg(
        F.min("price").alias("range_min"), F.max("price").alias("range_max"))
    sales = t["sales_txns"].filter(
        (F.col("source_system") == F.lit("KGEN")) & (F.col("status") == F.lit("P")) & (F.col("transaction_amount") != 0)) \
        .select("id", "product_code", "product_issue_num", "udac",
                (F.col("transaction_amount") * 12).cast(MONEY_TOTAL).alias("annual_price")).distinct()
    price = F.col("annual_price")
    gap = F.when(price < F.col("range_min"), price - F.col("range_min")).when(price > F.col("range_max"), price - F.col("range_max"))
    return sales.join(issues, ["product_code", "product_issue_num"]).join(ranges, ["udac", "directory_tier"]) \
        .withColumn("gap", gap.cast(MONEY_TOTAL)).filter(F.col("gap").isNotNull()).select(
        "id", "product_code", "product_issue_num", "udac", "directory_tier", "annual_price", "range_min", "range_max", "gap")
