"""Revenue-subledger reports: waterfall, revenue by period, contract positions,
deferred-revenue extracts and roll-forward, and subledger consistency checks.

All inputs come through :mod:`ledgerflow.sources`, so status, source, type and
soft-delete codes are already upper-cased and right-trimmed; "live" means a
``*rowdeleted`` code of ``'N'``.  Report parameters become literal bounds, so
date and code filters reach the Parquet scan.  Every aggregate is partially
aggregated before its shuffle; the only windows run over already-aggregated
rows (one per group and period), never over raw entries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import (
    first_chars, month_bounds, month_start, ntz, or_empty, prior_month_last_day,
    side_amount, strip_last_chars, ym_text, ymd_text,
)

MONEY_TOTAL = "decimal(29,4)"


def live(*cols: str) -> Column:
    """All the given soft-delete codes are ``'N'``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) == F.lit("N"))
    return cond


def live_entries(entries: DataFrame) -> DataFrame:
    """Ledger entries whose entry, journal entry and journal detail are live."""
    return entries.filter(live("sxrowdeleted", "je_rowdeleted", "detail_rowdeleted"))


def signed_entry_amount(amount: str = "sxtransactionalamt") -> Column:
    """``+amount`` for side ``'D'``, ``-amount`` for any other side."""
    return F.when(F.col("sxtype") == F.lit("D"), F.col(amount)).otherwise(-F.col(amount))


def live_journal_entries(entries: DataFrame) -> DataFrame:
    """One row per live journal entry id with its date.

    Entries of one JE share its date; the minimum makes the result one row per
    id whatever the data holds.
    """
    return (entries.filter(F.col("je_rowdeleted") == F.lit("N"))
            .groupBy("sxjournalentryid").agg(F.min("je_date").alias("je_date")))


# ---------------------------------------------------------------------------
# Pending schedule revenue
# ---------------------------------------------------------------------------

def pending_schedule_lines(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Pending lines (``'P'``) of active forecasts of live active items.

    Items are the small side of this join (one row per revenue item against
    many schedule lines); Spark broadcasts them when its size estimate allows
    and falls back to a shuffled join otherwise.
    """
    live_items = items.filter(live("sxrowdeleted") & (F.col("sxstatus") == F.lit("A")))
    pending = lines.filter(
        (F.col("forecast_status") == F.lit("A")) & live("forecast_rowdeleted", "sxrowdeleted")
        & (F.col("sxstatus") == F.lit("P")))
    return pending.join(
        live_items.select(F.col("sxid").alias("sxrevenueitemid"), "book_code", "alloc_map",
                          "producttype", "udac", F.col("sxsource").alias("item_source")),
        "sxrevenueitemid")


def revenue_waterfall(t: Mapping[str, DataFrame], book: str = "ASC606_ME") -> DataFrame:
    """Pending scheduled revenue of one book, long format.

    Grouped on the raw values (NULL apart from ``''``) and displayed afterwards
    with NULLs shown as ``''`` or 0, so rows may look alike.
    """
    lines = pending_schedule_lines(t["revenue_items"].filter(F.col("book_code") == F.lit(book)),
                                   t["schedule_lines"])
    keys = [ym_text("sxrecognitiondate").alias("accounting_period"), "book_code", "alloc_map",
            "producttype", "udac", "item_source", "sxjeentrycode", "sxjeentryid", "sxjeperiodcode"]
    agg = lines.groupBy(*keys).agg(F.sum("sxtrxamount").cast(MONEY_TOTAL).alias("amount"))
    return agg.select(
        "amount", "accounting_period",
        F.col("book_code").alias("accounting_book"),
        F.col("alloc_map").alias("pob_alloc_mapping"),
        "producttype", "udac",
        F.lit("").alias("schedule_status"),
        or_empty("sxjeentrycode").alias("journal_batch_id"),
        or_empty("item_source").alias("source_system"),
        F.coalesce(F.col("sxjeentryid"), F.lit(0)).cast("bigint").alias("posted_batch_id"),
        or_empty("sxjeperiodcode").alias("posted_period_code"),
    )


def pending_revenue_by_book_month(t: Mapping[str, DataFrame]) -> DataFrame:
    """Pending scheduled revenue per book and recognition month, every book."""
    lines = pending_schedule_lines(t["revenue_items"], t["schedule_lines"])
    return lines.groupBy("book_code", month_start("sxrecognitiondate").alias("recognition_month")).agg(
        F.sum("sxtrxamount").cast(MONEY_TOTAL).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )


# ---------------------------------------------------------------------------
# Revenue by period
# ---------------------------------------------------------------------------

def revenue_by_period(t: Mapping[str, DataFrame], year: int = 2024, month: int = 10,
                      book: str = "STD") -> DataFrame:
    """Signed functional revenue per JE, GL account and item code for one month.

    Credits are negative.  The grouping also holds the item's source, the
    account type and the item's product code, which are not shown, so rows may
    look alike.  Sorted by JE code, entry, date, business unit and account.
    """
    lo, hi = month_bounds(f"{year:04d}-{month:02d}")
    entries = live_entries(t["subledger_entries"]).filter(
        (F.col("book_code") == F.lit(book)) & (F.col("acct_type_code") == F.lit("SALES"))
        & (F.col("je_date") >= ntz(lo)) & (F.col("je_date") < ntz(hi)))
    items = t["revenue_items"].filter(live("sxrowdeleted")).select(
        F.col("sxid").alias("sxrevitemid"), F.col("sxsource").alias("item_source"),
        F.col("product_code").alias("item_product"), F.col("udac").alias("item_udac"),
        F.col("sxstatus").alias("item_status"))
    joined = entries.join(items, "sxrevitemid")
    keys = [
        F.col("je_code"), ymd_text("je_date").alias("je_date_text"),
        F.substring("sxacctstr", 7, 5).alias("gl_account"), F.col("book_code"),
        F.col("item_source"), F.col("sxjournalentryid"),
        first_chars("sxacctstr", 5).alias("business_unit"), F.col("acct_type_code"),
        F.col("item_product"), or_empty("item_udac").alias("udac"), F.col("item_status"),
    ]
    agg = joined.groupBy(*keys).agg(
        F.sum(signed_entry_amount("sxfunctionalamt")).cast(MONEY_TOTAL).alias("func_amount"))
    out = agg.select(
        "je_code", F.col("sxjournalentryid").alias("journal_entry_id"),
        F.col("je_date_text").alias("je_date"), "business_unit", "gl_account",
        F.col("book_code").alias("book"), "udac", "item_status", "func_amount")
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in
                         ("je_code", "journal_entry_id", "je_date", "business_unit", "gl_account")])


# ---------------------------------------------------------------------------
# Contract asset / liability position
# ---------------------------------------------------------------------------

POSITION_ACCOUNTS = (
    "RV210-24610-4100-888888-00000-000000000000000",
    "RV210-24655-4100-000000-00000-000000000000000",
)


def position_entries(t: Mapping[str, DataFrame], book: int = 5,
                     accounts: Sequence[str] = POSITION_ACCOUNTS) -> DataFrame:
    """Live position entries of one book and account set, with their order group.

    Keeps the entry's period index (``year * 12 + month``), its period code and
    its side amount (+ debit, - credit, NULL for other sides).
    """
    entries = t["subledger_entries"].filter(
        live("sxrowdeleted", "je_rowdeleted") & (F.col("sxbookid") == F.lit(book))
        & F.col("sxacctstr").isin(*accounts))
    items = t["revenue_items"].filter(
        live("sxrowdeleted", "order_group_rowdeleted") & (F.col("order_group_status") == F.lit("A"))
    ).select(F.col("sxid").alias("sxrevitemid"),
             strip_last_chars("order_group_code", 4).alias("order_group"))
    return entries.join(items, "sxrevitemid").select(
        "order_group", "period_code",
        (F.col("period_fiscal_year") * 12 + F.col("period_month")).alias("period_index"),
        side_amount("sxtransactionalamt", "sxtype").alias("amount"))


def _position_columns(amount: Column, thru: Column) -> list[Column]:
    return [
        thru.alias("thru_date"),
        F.col("order_group"),
        F.when(amount < 0, F.lit("Liability")).otherwise(F.lit("Asset")).alias("asslia_flg"),
        amount.cast(MONEY_TOTAL).alias("amount"),
    ]


def asset_liability_position(t: Mapping[str, DataFrame], year: int = 2024, month: int = 7,
                             book: int = 5, accounts: Sequence[str] = POSITION_ACCOUNTS) -> DataFrame:
    """Cumulative balance per order group through ``year``/``month``.

    ``thru_date`` is the group's greatest period code, not the argument.
    Groups netting to zero, or with only other-side entries, are absent.
    """
    entries = position_entries(t, book, accounts).filter(F.col("period_index") <= F.lit(year * 12 + month))
    agg = entries.groupBy("order_group").agg(
        F.sum("amount").alias("_amount"), F.max("period_code").alias("_thru"))
    return agg.filter(F.col("_amount") != 0).select(
        *_position_columns(F.col("_amount"), F.col("_thru")))


def asset_liability_history(t: Mapping[str, DataFrame], start: str = "2023-01", end: str = "2025-06",
                            book: int = 5, accounts: Sequence[str] = POSITION_ACCOUNTS) -> DataFrame:
    """The position of every order group at the end of each month in a range.

    Entries are first summed per group and period (a partial aggregate), then a
    running sum and running maximum per group give the position after each
    period with activity.  A period's position holds until the group's next
    active period, so each row is expanded over exactly the months it covers
    (``sequence`` + ``explode``): the output has one row per group and month,
    and nothing larger is ever built.
    """
    sy, sm = (int(x) for x in start.split("-"))
    ey, em = (int(x) for x in end.split("-"))
    first, last = sy * 12 + sm, ey * 12 + em
    per_period = position_entries(t, book, accounts).filter(F.col("period_index") <= F.lit(last)) \
        .groupBy("order_group", "period_index").agg(
            F.sum("amount").alias("_amount"), F.max("period_code").alias("_code"))
    running = Window.partitionBy("order_group").orderBy("period_index") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = Window.partitionBy("order_group").orderBy("period_index")
    cum = per_period.select(
        "order_group", "period_index",
        F.sum("_amount").over(running).alias("_cum"),
        F.max("_code").over(running).alias("_thru"),
        F.lead("period_index").over(nxt).alias("_next"),
    )
    span_from = F.greatest(F.col("period_index"), F.lit(first))
    span_to = F.least(F.coalesce(F.col("_next") - 1, F.lit(last)), F.lit(last))
    spans = cum.filter((F.col("_cum") != 0) & (span_from <= span_to))
    months = spans.select("*", F.explode(F.sequence(span_from, span_to)).alias("_m"))
    as_of_month = F.make_date(
        F.floor((F.col("_m") - 1) / 12).cast("int"), ((F.col("_m") - 1) % 12 + 1).cast("int"), F.lit(1))
    return months.select(as_of_month.alias("as_of_month"), *_position_columns(F.col("_cum"), F.col("_thru"))) \
        .select("as_of_month", "order_group", "thru_date", "asslia_flg", "amount")


# ---------------------------------------------------------------------------
# Deferred-revenue extracts for the GL interface
# ---------------------------------------------------------------------------

DEFERRED_PRODUCT_TYPES = ("V", "R", "H", "S")

EXTRACT_COLUMNS = (
    "pob_create_date", "je_date", "trx_date", "extract_date", "item_code", "gl_account", "book",
    "source_system", "journal_entry_id", "business_unit", "je_type", "logical_acnt",
    "activity_type", "mbs_dept_code", "mbs_invoice_id", "ext_customer_id", "billing_account",
    "sv_item_id", "sv_order_id", "charge_type", "udac", "je_amount", "print_code",
    "directory_issue_number", "reason_code", "start_date", "end_date", "term_in_days",
    "product_type", "account_type", "account_sub_type", "item_status",
)


def _pad_part(part: Column) -> Column:
    return F.right(F.concat_ws("", F.lit("0"), part.cast("string")), F.lit(2))


def deferred_revenue_entries(t: Mapping[str, DataFrame], as_of="2025-01-15",
                             side: str = "billing", book: str = "STD") -> DataFrame:
    """Deferred-revenue (``DR``) entries of the fiscal period before ``as_of``.

    ``side='billing'`` keeps entries raised by billing (no schedule line,
    ``AR-UNEARNED``); ``side='release'`` keeps releases by the revenue schedule
    (``UNEARNED-REVENUE``); ``side=None`` keeps both, which are disjoint.
    Every distinct forecast of the entry's item repeats the entry, as the GL
    interface expects; where its schedule lines disagree on the forecast's
    dates, it runs from the earliest start to the latest end.  Book, period, account type, product and forecast are
    not filtered for soft deletes.
    """
    day = prior_month_last_day(as_of)
    entries = t["subledger_entries"].filter(
        live("sxrowdeleted", "je_rowdeleted", "detail_rowdeleted")
        & (F.col("book_code") == F.lit(book)) & (F.col("acct_type_code") == F.lit("DR"))
        & (F.col("period_startdate") <= ntz(day)) & (F.col("period_enddate") >= ntz(day)))
    if side == "billing":
        entries = entries.filter(F.col("sxforecastdetid").isNull())
    elif side == "release":
        entries = entries.filter(F.col("sxforecastdetid").isNotNull())
    elif side is not None:
        raise ValueError(f"side must be 'billing', 'release' or None, not {side!r}")
    items = t["revenue_items"].filter(
        live("sxrowdeleted") & F.col("producttype").isin(*DEFERRED_PRODUCT_TYPES)
        & (F.col("sxsource") == F.lit("KGEN")))
    forecasts = t["schedule_lines"].groupBy(F.col("sxrevenueitemid").alias("_item"), "sxrevforecastid").agg(
        F.min("forecast_startdate").alias("_fstart"), F.max("forecast_enddate").alias("_fend"))
    e = entries.select(
        "sxrevitemid", "je_date", "je_createdate", "sxacctstr", "book_code", "sxjournalentryid",
        "sxforecastdetid", "acct_type_code", "sxtype", "sxtransactionalamt")
    joined = e.join(items.withColumnRenamed("sxid", "sxrevitemid")
                    .withColumnRenamed("book_code", "item_book"), "sxrevitemid") \
        .join(forecasts, F.col("sxrevitemid") == F.col("_item"))
    create_date = F.concat_ws("", F.year("sxcreatedate").cast("string"),
                              _pad_part(F.month("sxcreatedate")), _pad_part(F.dayofmonth("je_createdate")))
    return joined.select(
        create_date.alias("pob_create_date"),
        ymd_text("je_date").alias("je_date"),
        ymd_text("sxtrxdate").alias("trx_date"),
        F.col("extractdate").alias("extract_date"),
        F.col("sxcode").alias("item_code"),
        F.substring("sxacctstr", 7, 5).alias("gl_account"),
        F.col("book_code").alias("book"),
        F.col("sxsource").alias("source_system"),
        F.col("sxjournalentryid").alias("journal_entry_id"),
        first_chars("sxacctstr", 5).alias("business_unit"),
        F.when(F.col("sxforecastdetid").isNull(), F.lit("AR-UNEARNED"))
        .otherwise(F.lit("UNEARNED-REVENUE")).alias("je_type"),
        F.col("acct_type_code").alias("logical_acnt"),
        F.col("product_code").alias("activity_type"),
        or_empty("mbsdeptcode").alias("mbs_dept_code"),
        or_empty("mbsinvoiceid").alias("mbs_invoice_id"),
        F.col("customer_group_code").alias("ext_customer_id"),
        F.col("billingaccount").alias("billing_account"),
        or_empty("svitemid").alias("sv_item_id"),
        or_empty("svorderid").alias("sv_order_id"),
        F.col("chargetype").alias("charge_type"),
        or_empty("udac").alias("udac"),
        signed_entry_amount().cast("decimal(19,4)").alias("je_amount"),
        or_empty("printcode").alias("print_code"),
        F.coalesce(F.col("directoryissuenumber"), F.lit(0)).cast("int").alias("directory_issue_number"),
        or_empty("reasoncode").alias("reason_code"),
        ymd_text("_fstart").alias("start_date"),
        ymd_text("_fend").alias("end_date"),
        F.col("sxtermindays").cast("int").alias("term_in_days"),
        or_empty("producttype").alias("product_type"),
        F.col("accounttype").alias("account_type"),
        F.col("accountsubtype").alias("account_sub_type"),
        F.col("sxstatus").alias("item_status"),
    )


def deferred_revenue_billing_entries(t: Mapping[str, DataFrame], as_of="2025-01-15") -> DataFrame:
    return deferred_revenue_entries(t, as_of, side="billing")


def deferred_revenue_release_entries(t: Mapping[str, DataFrame], as_of="2025-01-15") -> DataFrame:
    return deferred_revenue_entries(t, as_of, side="release")


def deferred_revenue_rollforward(t: Mapping[str, DataFrame]) -> DataFrame:
    """Opening, billed, released, other and closing deferred revenue per period.

    One partial aggregate per (book, account string, period), then a running
    sum per (book, account string) over those few rows; period codes
    (``yyyy-mm``) sort in time order.
    """
    dr = live_entries(t["subledger_entries"]).filter(F.col("acct_type_code") == F.lit("DR"))
    amt = F.col("sxtransactionalamt")
    side = F.col("sxtype")
    signed = F.when(side == "D", amt).when(side == "C", -amt).otherwise(F.lit(0))
    agg = dr.groupBy("book_code", "sxacctstr", "period_code").agg(
        F.sum(signed).alias("movement"),
        F.sum(F.when((side == "C") & F.col("sxforecastdetid").isNull(), amt).otherwise(F.lit(0))).alias("billed"),
        F.sum(F.when((side == "D") & F.col("sxforecastdetid").isNotNull(), amt).otherwise(F.lit(0))).alias("released"),
    )
    running = Window.partitionBy("book_code", "sxacctstr").orderBy("period_code") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum("movement").over(running)
    out = agg.select("book_code", "sxacctstr", "period_code", "billed", "released", "movement",
                     closing.alias("closing"))
    return out.select(
        "book_code", "sxacctstr", "period_code",
        (F.col("closing") - F.col("movement")).cast(MONEY_TOTAL).alias("opening"),
        F.col("billed").cast(MONEY_TOTAL).alias("billed"),
        F.col("released").cast(MONEY_TOTAL).alias("released"),
        (F.col("movement") - F.col("released") + F.col("billed")).cast(MONEY_TOTAL).alias("other"),
        F.col("movement").cast(MONEY_TOTAL).alias("movement"),
        F.col("closing").cast(MONEY_TOTAL).alias("closing"),
    )


# ---------------------------------------------------------------------------
# Subledger consistency checks
# ---------------------------------------------------------------------------

def schedule_vs_recognised(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per live item: original amount against scheduled, posted, pending and released.

    Both sides are aggregated to one row per item before the joins, so no
    item's lines are multiplied by its entries.
    """
    items = t["revenue_items"].filter(live("sxrowdeleted")).select("sxid", "book_code", "sxtrxoriginalamount")
    lines = t["schedule_lines"].filter(
        live("sxrowdeleted", "forecast_rowdeleted") & (F.col("forecast_status") == F.lit("A")))
    sched = lines.groupBy(F.col("sxrevenueitemid").alias("sxid")).agg(
        F.sum("sxtrxamount").alias("_scheduled"),
        F.sum(F.when(F.col("sxactualdate").isNotNull(), F.col("sxtrxamount")).otherwise(F.lit(0))).alias("_posted"))
    released = live_entries(t["subledger_entries"]).filter(
        (F.col("acct_type_code") == F.lit("SALES")) & (F.col("sxtype") == F.lit("C"))
    ).groupBy(F.col("sxrevitemid").alias("sxid")).agg(F.sum("sxtransactionalamt").alias("_released"))
    joined = items.join(sched, "sxid", "left").join(released, "sxid", "left")
    zero = F.lit(0)
    scheduled = F.coalesce(F.col("_scheduled"), zero)
    posted = F.coalesce(F.col("_posted"), zero)
    return joined.select(
        "sxid", "book_code", "sxtrxoriginalamount",
        scheduled.cast(MONEY_TOTAL).alias("scheduled"),
        posted.cast(MONEY_TOTAL).alias("posted"),
        (scheduled - posted).cast(MONEY_TOTAL).alias("pending"),
        F.coalesce(F.col("_released"), zero).cast(MONEY_TOTAL).alias("released"),
        (F.col("sxtrxoriginalamount") - scheduled).cast(MONEY_TOTAL).alias("gap"),
    )


def journal_entry_balance_check(t: Mapping[str, DataFrame]) -> DataFrame:
    """Journal entries whose live debits and credits differ, or that hold other sides."""
    e = live_entries(t["subledger_entries"])
    amt = F.col("sxtransactionalamt")
    side = F.col("sxtype")
    agg = e.groupBy("sxjournalentryid").agg(
        F.min("je_code").alias("je_code"),
        F.min("book_code").alias("book_code"),
        F.sum(F.when(side == "D", amt).otherwise(F.lit(0))).alias("_d"),
        F.sum(F.when(side == "C", amt).otherwise(F.lit(0))).alias("_c"),
        F.sum(F.when(side.isin("D", "C"), F.lit(0)).otherwise(F.lit(1))).cast("bigint").alias("other_rows"),
    )
    return agg.filter((F.col("_d") != F.col("_c")) | (F.col("other_rows") > 0)).select(
        "sxjournalentryid", "je_code", "book_code",
        F.col("_d").cast(MONEY_TOTAL).alias("debits"),
        F.col("_c").cast(MONEY_TOTAL).alias("credits"),
        (F.col("_d") - F.col("_c")).cast(MONEY_TOTAL).alias("difference"),
        "other_rows",
    )


def posted_lines_without_je(t: Mapping[str, DataFrame]) -> DataFrame:
    """Live posted schedule lines whose JE is missing or not live."""
    lines = t["schedule_lines"].filter(live("sxrowdeleted") & F.col("sxactualdate").isNotNull())
    jes = live_journal_entries(t["subledger_entries"]).select(F.col("sxjournalentryid").alias("sxjeentryid"))
    return lines.join(jes, "sxjeentryid", "left_anti").select(
        "sxid", "sxrevenueitemid", "sxjeentryid", "sxactualdate", "sxtrxamount")


def items_with_multiple_forecasts(t: Mapping[str, DataFrame]) -> DataFrame:
    """Items with two or more distinct forecasts, and how many of them are active."""
    f = t["schedule_lines"].select(
        "sxrevenueitemid", "sxrevforecastid",
        ((F.col("forecast_status") == F.lit("A")) & live("forecast_rowdeleted")).alias("_active"),
    ).groupBy("sxrevenueitemid", "sxrevforecastid").agg(F.max(F.col("_active").cast("int")).alias("_active"))
    agg = f.groupBy("sxrevenueitemid").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.sum("_active").cast("bigint").alias("active_forecasts"))
    return agg.filter(F.col("forecasts") >= 2)


def late_subledger_postings(t: Mapping[str, DataFrame]) -> DataFrame:
    """Release entries booked in a period after the month their line was posted."""
    releases = live_entries(t["subledger_entries"]).filter(F.col("sxforecastdetid").isNotNull()) \
        .select("sxid", "sxforecastdetid", "period_code", "period_startdate")
    lines = t["schedule_lines"].select(F.col("sxid").alias("sxforecastdetid"),
                                       month_start("sxactualdate").alias("actual_month"))
    joined = releases.join(lines, "sxforecastdetid")
    start = F.col("period_startdate").cast("date")
    late = joined.filter(start > F.col("actual_month"))
    months = F.floor(F.months_between(F.trunc(start, "month"), F.col("actual_month")))
    return late.select("sxid", "sxforecastdetid", "actual_month", "period_code",
                       months.cast("int").alias("months_late"))


def approx_items_per_period(t: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items per book and fiscal period."""
    e = live_entries(t["subledger_entries"])
    return e.groupBy("book_code", "period_code").agg(
        F.approx_count_distinct("sxrevitemid", rsd).alias("items"),
        F.count(F.lit(1)).alias("entries"))


# ---------------------------------------------------------------------------
# Schedule labels
# ---------------------------------------------------------------------------

def with_period_label(lines: DataFrame, jes: DataFrame) -> DataFrame:
    """Adds ``label`` and ``je_day`` to schedule lines.

    ``jes`` holds one row per live journal entry (``sxjournalentryid``,
    ``je_date``).  Unposted lines are ``<recognition yyyymm>-F``; posted lines
    are ``<JE yyyymm>-R`` when recognised in or after the JE month, else
    ``<JE yyyymm>-C``; a posted line without a live JE reads ``0-R``.
    """
    j = jes.select(F.col("sxjournalentryid").alias("_je_id"), F.col("je_date").alias("_je_date"))
    joined = lines.join(j, F.col("sxjeentryid") == F.col("_je_id"), "left")
    rec_ym = ym_text("sxrecognitiondate")
    je_ym = ym_text("_je_date")
    label = F.when(F.col("sxactualdate").isNull(), F.concat(rec_ym, F.lit("-F"))) \
        .when(rec_ym >= je_ym, F.concat(je_ym, F.lit("-R"))) \
        .otherwise(F.concat(je_ym, F.lit("-C")))
    return joined.withColumn("label", label).withColumn("je_day", F.col("_je_date").cast("date")) \
        .drop("_je_id")


def schedule_period_labels(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each live schedule line labelled forecast, recognised or catch-up."""
    lines = t["schedule_lines"].filter(live("sxrowdeleted"))
    labelled = with_period_label(lines, live_journal_entries(t["subledger_entries"]))
    return labelled.select("sxid", "sxrevenueitemid", "label", "je_day")


def load_subledger_snapshot(t: Mapping[str, DataFrame]) -> DataFrame:
    """The normalised revenue items (codes upper-cased and right-trimmed).

    Normalisation happens in the loader (:mod:`ledgerflow.sources.tables`);
    :func:`ledgerflow.sources.sinks.write_subledger_snapshot` writes all four
    normalised tables.
    """
    return t["revenue_items"].select(
        "sxid", "sxbookid", "sxcode", "sxsource", "sxstatus", "order_group_id", "order_group_code",
        "order_group_status", "order_group_rowdeleted", "sxrowdeleted")

