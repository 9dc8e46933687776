"""Obligations over time: prices in force, overlapping terms, changes between snapshots, and links to billed items.

Joins on time don't gather a key's whole history in one task: timelines are
cut at month bounds, and terms meet only in the months that they cover.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import month_start
from ledgerflow.plans.contracts import qualifying_crm_sales


def price_at_booking(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each CRM obligation with the monthly price in force when it was created.

    An as-of join: prices and obligations of an order item are merged in time
    order, month by month, and each month starts with the last price of the
    months before.  So a busy item is spread over its months.
    """
    keys = ["pob_svorderid", "pob_svitemid"]
    price = F.struct(F.col("created_date").alias("price_from"), F.col("id").alias("price_id"), F.col("transaction_amount").alias("monthly_price"))
    prices = qualifying_crm_sales(t["sales_txns"]).select(
        F.col("order_id").alias(keys[0]), F.col("sv_item_id").alias(keys[1]), "created_date", price.alias("price")).dropna(subset=keys)
    prices = prices.groupBy(*keys, "created_date").agg(F.max("price").alias("price"))
    booked = t["obligations"].filter(F.col("pob_source") == F.lit("SFDC")).select("id", *keys, "created_date")
    keyed = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
    events = prices.withColumn("id", F.lit(None).cast("long")).unionByName(
        booked.filter(keyed).withColumn("price", F.lit(None).cast(prices.schema["price"].dataType))
    ).withColumn("month", month_start("created_date"))
    before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*keys, "month").agg(F.max("price").alias("price")).select(
        *keys, "month", F.max("price").over(before).alias("carried"))
    # At the same instant the price goes first, so it is already in force.
    merged = Window.partitionBy(*keys, "month").orderBy("created_date", F.col("id").asc_nulls_first())
    latest = F.last("price", ignorenulls=True).over(merged.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.withColumn("latest", latest).filter(F.col("id").isNotNull()).join(carried, [*keys, "month"]).select(
        "id", "created_date", F.coalesce("latest", "carried").alias("price"))
    rest = booked.filter(~keyed).select("id", "created_date", F.lit(None).cast(prices.schema["price"].dataType).alias("price"))
    return found.unionByName(rest).select("id", "created_date", "price.price_id", "price.monthly_price", "price.price_from")


def overlapping_item_terms(t: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of obligations of one order item whose terms share a day.

    Of two overlapping terms the later one starts within the other, so each
    row looks up the terms that cover the month it starts in.  That finds each
    pair once, and a busy item's rows are spread over their months.
    """
    def day(name: str) -> Column:
        return F.when(F.col(name).rlike(r"\A[0-9]{8}\z"), F.expr(f"try_to_date({name}, 'yyyyMMdd')"))

    keys = ["pob_svorderid", "pob_svitemid"]
    filled = functools.reduce(Column.__and__, (F.trim(k) != "" for k in keys))
    terms = t["obligations"].filter(
        filled & (F.col("status") == F.lit("C")) & (F.coalesce("exclude_n", F.lit("N")) != F.lit("Y"))
        & (F.col("pob_transactionamount") > F.lit("0.01").cast("decimal(19,4)"))
    ).select("id", *keys, day("pob_revenuestart").alias("start"), day("pob_revenueend").alias("end")).filter(F.col("start") <= F.col("end"))
    later = terms.withColumn("month", month_start("start"))
    earlier = terms.select(*keys, *(F.col(c).alias(f"first_{c}") for c in ("id", "start", "end")),
                           F.explode(F.expr("sequence(trunc(start, 'MM'), trunc(end, 'MM'), interval 1 month)")).alias("month"))
    order = F.struct("first_start", "first_id") < F.struct("start", "id")
    pairs = later.join(earlier, [*keys, "month"]).filter(order & (F.col("start") <= F.col("first_end")))
    end = F.least("end", "first_end")
    return pairs.select(F.least("id", "first_id").alias("first_id"), F.greatest("id", "first_id").alias("second_id"), *keys,
                        F.col("start").alias("overlap_start"), end.alias("overlap_end"), (F.datediff(end, "start") + 1).alias("overlap_days"))


#: Keys in one range of the comparison of two snapshots.
RANGE = 4096


def range_digests(snapshot: DataFrame, key: str = "id", size: int = RANGE) -> DataFrame:
    """Number of rows and a digest of their content for each range of ``size`` keys (``key`` is a whole number).

    Equal rows have equal digests in any order.  Keep them with the snapshot
    to find what changed without reading the ranges that did not.
    """
    columns = [c for f in snapshot.columns for c in (F.col(f), F.isnull(f))]
    row = F.xxhash64(*columns)
    return snapshot.groupBy(F.floor(F.col(key) / size).alias("range")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(row).alias("digest"), F.sum(row.cast("decimal(20,0)")).alias("total"))


def snapshot_changes(old: DataFrame, new: DataFrame, key: str = "id", size: int = RANGE) -> DataFrame:
    """Rows inserted, updated and deleted between two snapshots with unique keys.

    Returns ``key``, ``change`` and, for an update, ``changed_columns`` in
    table order.  Only ranges of keys whose digests differ are compared.
    """
    before, after = range_digests(old, key, size), range_digests(new, key, size)
    same = before.join(after, ["range", "rows", "digest", "total"]).select("range")
    place = F.floor(F.col(key) / size)
    left, right = (df.withColumn("_range", place).join(same, F.col("_range") == F.col("range"), "left_anti").select(
        F.col(key).alias("_key"), F.struct(*df.columns).alias(side)) for df, side in ((old, "old"), (new, "new")))
    rows = left.join(right, "_key", "full")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = F.filter(F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in old.columns)), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").otherwise("UPDATE")
    return rows.select(F.col("_key").alias(key), change.alias("change"),
                       F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")
                       ).filter((F.col("change") != "UPDATE") | (F.size("changed_columns") > 0))


def item_links(obligations: DataFrame, sales: DataFrame, least: float = 0.5, margin: float = 0.05) -> DataFrame:
    """The billed item behind each obligation, from what both sources say about it.

    Candidates share directory and item code and either the monthly price or
    the season.  Each is scored by directory issue, price, term and the days
    from the sale to the start of revenue; the best item is linked if it
    reaches ``least`` and leads the next one by ``margin``.  Returns ``id``,
    ``sv_item_id`` and ``score`` (0 to 1).
    """
    start, end = (F.expr(f"try_to_date(pob_revenue{x}, 'yyyyMMdd')") for x in ("start", "end"))
    months = F.greatest(F.round(F.months_between(F.date_add("end", 1), "start")), F.lit(1)).cast("int")
    pobs = obligations.select("id", "pob_productcode", "pob_dirissuenumber", "pob_udac", "pob_transactionamount",
                              start.alias("start"), end.alias("end")).filter("start <= end").withColumn("months", months).withColumn(
        "price", F.round(F.col("pob_transactionamount") / F.col("months"), 2).cast("decimal(19,2)"))
    rows = sales.filter((F.col("source_system") == F.lit("KGEN")) & (F.trim("sv_item_id") != "")).select(
        "sv_item_id", F.col("product_code").alias("pob_productcode"), F.col("udac").alias("pob_udac"), "product_issue_num",
        F.round("transaction_amount", 2).cast("decimal(19,2)").alias("sale_price"), "contract_term", F.to_date("created_date").alias("sold")).distinct()
    season = lambda day: F.floor(F.months_between(F.trunc(day, "month"), F.lit("2000-01-01").cast("date")) / 3).cast("int")
    keys = ["pob_productcode", "pob_udac", "block"]
    text = lambda kind, value: F.concat(F.lit(kind), value.cast("string"))
    blocks = F.explode(F.array(text("price ", F.col("price")), *(text("season ", season("start") + i) for i in (-1, 0, 1))))
    found = pobs.withColumn("block", blocks).join(
        rows.withColumn("block", F.explode(F.array(text("price ", F.col("sale_price")), text("season ", season("sold"))))), keys)
    near = F.greatest(1 - F.abs(F.datediff("sold", "start")) / F.lit(120.0), F.lit(0.0))
    one = lambda condition, weight: F.when(condition, F.lit(weight)).otherwise(F.lit(0.0))
    score = (one(F.col("product_issue_num") == F.col("pob_dirissuenumber"), 0.25) + one(F.col("sale_price") == F.col("price"), 0.35)
             + one(F.col("contract_term") == F.col("months"), 0.15) + 0.25 * near)
    items = found.groupBy("id", "sv_item_id").agg(F.max(score).alias("score"))
    best = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "sv_item_id"))
    after = F.lead("score").over(Window.partitionBy("id").orderBy(F.desc("score"), "sv_item_id"))
    return items.withColumns({"place": best, "next": F.coalesce(after, F.lit(0.0))}).filter(
        (F.col("place") == 1) & (F.col("score") >= least) & (F.col("score") - F.col("next") >= margin)).select("id", "sv_item_id", "score")


def link_quality(links: DataFrame, known: DataFrame) -> DataFrame:
    """Precision and recall of ``links`` against ``known`` (``id``, ``sv_item_id``), as one row."""
    right = F.count_if(F.col("sv_item_id") == F.col("known")).alias("right")
    joined = known.select("id", F.col("sv_item_id").alias("known")).join(links, "id", "full")
    counts = joined.agg(right, F.count("sv_item_id").alias("linked"), F.count("known").alias("known"))
    share = lambda of: F.try_divide(F.col("right").cast("double"), F.col(of))
    return counts.select("linked", "known", "right", share("linked").alias("precision"), share("known").alias("recall"))
