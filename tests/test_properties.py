"""Laws the jobs must keep, checked over the small and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import allocation, subledger, suggest, tax
from ledgerflow.sources import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def t(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return Tables(spark, path)


def ids(df, col="journal_id"):
    return {r[0] for r in df.select(col).distinct().collect()}


def test_deferred_extracts_are_disjoint_and_cover_all_entries(t):
    billing = subledger.deferred_revenue_billing_entries(t).count()
    release = subledger.deferred_revenue_release_entries(t).count()
    both = subledger.deferred_revenue_entries(t, side=None).count()
    assert billing + release == both


def test_allocation_detail_for_all_orders_is_the_union_of_single_orders(t):
    everything = allocation.allocation_detail(t)
    codes = [r[0] for r in everything.select("order_group_code").distinct().orderBy("order_group_code").collect()]
    for code in codes[:4]:
        single = allocation.allocation_detail(t, order_code=code)
        mine = everything.filter(F.col("order_group_code") == code)
        assert sorted(map(tuple, single.collect())) == sorted(map(tuple, mine.collect()))


def test_position_history_month_equals_the_position(t):
    hist = subledger.asset_liability_history(t).filter(F.col("as_of_month") == F.lit("2024-07-01").cast("date"))
    pos = subledger.asset_liability_position(t)
    cols = ["thru_date", "order_group", "asslia_flg", "amount"]
    assert sorted(map(tuple, hist.select(*cols).collect())) == sorted(map(tuple, pos.select(*cols).collect()))


def test_pending_by_book_month_sums_the_waterfall(t):
    wf = subledger.revenue_waterfall(t).groupBy("accounting_period").agg(F.sum("amount").alias("a"))
    pb = subledger.pending_revenue_by_book_month(t).filter(F.col("book_code") == "ASC606_ME") \
        .select(F.date_format("recognition_month", "yyyyMM").alias("accounting_period"), F.col("amount").alias("a"))
    assert sorted(map(tuple, wf.collect())) == sorted(map(tuple, pb.collect()))


def test_untaxed_plus_taxed_is_the_reconciliation(t):
    full = tax.charge_tax_reconciliation(t)
    untaxed = tax.untaxed_charges(t).count()
    assert untaxed + full.filter(F.col("tax_charged") == "Y").count() == full.count()


def test_account_suggestion_beats_logical_account_baseline_on_held_out_lines(t):
    """Hide a fifth of the rule-assigned lines, suggest their accounts from the rest.

    The suggestion must be right at least as often as always answering the
    most common account of the line's logical account (the coarsest level).
    """
    assigned = suggest.training_lines(t).withColumn("_fold", F.abs(F.xxhash64("journal_id")) % 5)
    train = assigned.filter(F.col("_fold") != 0)
    test = assigned.filter(F.col("_fold") == 0).dropDuplicates(["journal_id"])
    if test.count() == 0:
        pytest.skip("no held-out lines")
    cols = ["journal_id", *suggest.LEVELS[0], "account"]
    full = suggest.suggest_accounts(train, test.select(*cols))
    base = suggest.suggest_accounts(train, test.select(*cols), levels=suggest.LEVELS[-1:])
    def hit(df):
        return df.filter(F.col("suggested_account") == F.col("account")).count()

    assert hit(full) >= hit(base)
    assert hit(full) > 0
