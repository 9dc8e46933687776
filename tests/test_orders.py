"""Hand-computed cases of the reports that follow orders and accounts.

Ids, codes and amounts are made up for these tests.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from test_cases import  tables

from ledgerflow import jobs
from ledgerflow.plans import allocation, orders, subledger, tax
from ledgerflow.session import is_local
from ledgerflow.sources import Tables
from ledgerflow.sources.remote import range_predicates


def test_orders_chain_through_shared_accounts(spark):
    item = {"sxrowdeleted": "N", "order_group_rowdeleted": "n ", "order_group_status": "A"}
    rows = [(5, "x"), (3, "X "), (3, "y"), (9, "y"), (7, "z"), (8, None), (6, " "), (6, None)]
    items = [{**item, "sxid": i, "order_group_id": g, "billingaccount": a} for i, (g, a) in enumerate(rows)]
    items.append({**item, "sxid": 99, "order_group_id": 7, "billingaccount": "x", "sxrowdeleted": "Y"})
    got = {tuple(r) for r in orders.linked_customer_orders(tables(spark, revenue_items=items)).collect()}
    assert got == {(5, 3, 3, 1), (3, 3, 3, 2), (9, 3, 3, 1), (7, 7, 1, 1), (8, 8, 1, 0), (6, 6, 1, 0)}


def test_schedule_adds_up_and_reversal_negates(spark):
    pob = {"status": "C", "pob_revenuestart": "20240130", "pob_revenueend": "20240302"}
    rows = [{**pob, "id": 1, "pob_transactionamount": D("100.0050")}, {**pob, "id": 2, "pob_transactionamount": D("-100.0050")},
            {**pob, "id": 3, "pob_revenueend": "20240231"}, {**pob, "id": 4, "pob_revenueend": "20240101"},
            {**pob, "id": 5, "pob_revenuestart": ""}, {**pob, "id": 6, "exclude_n": "Y"}, {**pob, "id": 7, "status": "X"}]
    t = tables(spark, obligations=rows)
    got = sorted(map(tuple, orders.obligation_revenue_schedule(t).collect()))
    # 33 days: 2 in January, 29 in February, 2 in March.  Through January 6.0609..., through February 93.9440...
    months = [(dt.date(2024, 1, 1), 2, D("6.06")), (dt.date(2024, 2, 1), 29, D("87.88")), (dt.date(2024, 3, 1), 2, D("6.065"))]
    assert got == [(1, *m) for m in months] + [(2, a, b, -c) for a, b, c in months]
    bad = {r["id"]: r["reason"] for r in orders.quarantined_obligations(t).collect()}
    assert bad == {3: "impossible date", 4: "start after end", 5: "missing date"}


def test_order_amounts_are_summed_once_each(spark):
    live = {"sxrowdeleted": "N"}
    t = tables(
        spark,
        obligations=[{"id": i, "status": s, "pob_svorderid": o, "pob_transactionamount": D(10)} for i, s, o in
                     [(1, "C", "A"), (2, "C", "A"), (3, "X", "A"), (4, "C", "")]],
        invoice_lines=[{"file_seq_num": f, "file_status": s, "last_version_ind": "Y", "sv_order_id": "A", "line_amt": D(3)}
                       for f, s in [(1, "LC"), (1, "ER"), (2, "ER")]],
        revenue_items=[{**live, "sxid": 1, "book_code": "std ", "svorderid": "A", "sxstatus": "A", "sxtrxoriginalamount": D(7)},
                       {**live, "sxid": 2, "book_code": "TAXBK", "svorderid": "A", "sxstatus": "A", "sxtrxoriginalamount": D(99)}],
        subledger_entries=[{**live, "sxid": i, "je_rowdeleted": "N", "detail_rowdeleted": "N", "book_code": "STD", "sxrevitemid": 1,
                            "acct_type_code": "SALES", "sxtype": side, "sxfunctionalamt": D(a)} for i, (side, a) in enumerate([("C", 5), ("D", 1)])],
        schedule_lines=[{**live, "sxid": i, "forecast_rowdeleted": "N", "sxstatus": "P", "forecast_status": "A", "sxrevenueitemid": 1,
                         "sxtrxamount": D(2)} for i in range(3)])
    assert [tuple(r) for r in orders.order_revenue_reconciliation(t).collect()] == [("A", D(20), D(6), D(7), D(4), D(6))]


def test_credits_settle_the_oldest_debits(spark):
    def line(i, account, day, side, amount):
        return {"journal_id": i, "account_id": account, "logical_acnt": "AR-OPEN", "cr_dr_ind": side, "activity_amt": D(amount),
                "ctcr_batch_prog_dt": dt.datetime.combine(day, dt.time(23, 59))}
    lines = [line(1, 1, dt.date(2025, 3, 1), "DR", 100), line(1, 1, dt.date(2025, 3, 1), "DR", 100),
             line(2, 1, dt.date(2025, 5, 15), "DR", 50), line(3, 1, dt.date(2025, 6, 30), "DR", 20),
             line(4, 1, dt.date(2025, 6, 29), "CR", 120), line(5, 1, dt.date(2025, 7, 1), "CR", 999),
             line(6, 2, dt.date(2025, 6, 1), "DR", 10), line(7, 2, dt.date(2025, 1, 1), "CR", 15),
             line(8, 3, dt.date(2025, 6, 1), "DR", 10), line(9, 3, dt.date(2025, 6, 1), None, 10)]
    got = sorted(map(tuple, orders.receivables_ageing(tables(spark, journal=lines)).collect()))
    assert got == [(1, D(50), D(20), D(30), D(0), D(0), D(0)), (2, D(-5), D(0), D(0), D(0), D(0), D(-5))]


def test_sales_below_and_above_the_range(spark):
    schedule = {"directory_code": "D1", "directory_issue_num": 2024, "isdeleted": 0}
    price = {"udac": "U", "directory_number": "D1", "dir_issue": 2024, "isdeleted": 0}
    sale = {"source_system": "KGEN", "status": "P", "product_code": "D1", "product_issue_num": 2024, "udac": "U"}
    t = tables(spark,
               product_schedules=[{**schedule, "schedule_id": 1, "directory_tier": "T1"}, {**schedule, "schedule_id": 2, "directory_tier": "T1"},
                                  {**schedule, "schedule_id": 3, "directory_tier": None}],
               tier_prices=[{**price, "price_id": i, "list_price": p} for i, p in enumerate([D(10), D(20), None])],
               sales_txns=[{**sale, "id": i, "transaction_amount": D(a)} for i, a in enumerate([5, 10, 20, 21, 0])])
    got = sorted((r["id"], r["directory_tier"], r["gap"]) for r in orders.sales_outside_market_range(t).collect())
    assert got == [(0, "T1", D(-60)), (3, "T1", D(12))]


def test_price_is_shared_by_fair_value(spark):
    line = {"sxstatus": "a", "bundle_status": "A", "sxrowdeleted": "N", "bundle_rowdeleted": "N"}
    rows = [(1, 1, 100, 1, None, 30), (1, 2, 0, 1, None, 30), (1, 3, 0, 1, "N", None), (1, 4, 50, 9, "Y", 0),
            (2, 5, 8, None, None, 8), (2, 6, 2, -1, None, 1)]
    t = tables(spark, allocation_lines=[{**line, "sxbundleid": b, "sxrevitemid": i, "sxorigamount": D(o), "sxexcluded": x,
                                         "sxfmv": None if f is None else D(f), "sxallocamount": None if a is None else D(a)}
                                        for b, i, o, f, x, a in rows])
    got = {r["sxrevitemid"]: (r["allocated"], r["change"]) for r in allocation.allocate_transaction_price(t).collect()}
    assert got == {1: (D("33.34"), D("3.34")), 2: (D("33.33"), D("3.33")), 3: (D("33.33"), None), 4: (D(0), D(0)),
                   5: (D(8), D(0)), 6: (D(2), D(1))}


def test_forecast_with_disagreeing_dates_gives_one_row(spark):
    entry = {"sxid": 1, "sxrevitemid": 1, "sxrowdeleted": "N", "je_rowdeleted": "N", "detail_rowdeleted": "N", "book_code": "STD",
             "acct_type_code": "DR", "sxforecastdetid": 5, "sxtype": "D", "sxtransactionalamt": D(1),
             "period_startdate": dt.datetime(2024, 12, 1), "period_enddate": dt.datetime(2024, 12, 31)}
    lines = [{"sxid": i, "sxrevenueitemid": 1, "sxrevforecastid": 4, "forecast_startdate": dt.datetime(2024, m, 1),
              "forecast_enddate": dt.datetime(2025, m, 1)} for i, m in enumerate([3, 2])]
    t = tables(spark, subledger_entries=[entry], schedule_lines=lines,
               revenue_items=[{"sxid": 1, "sxrowdeleted": "N", "producttype": "V", "sxsource": "KGEN"}])
    rows = subledger.deferred_revenue_release_entries(t).collect()
    assert [(r["start_date"], r["end_date"]) for r in rows] == [("20240201", "20250301")]


def test_remote_read_spreads_high_ids():
    low, high = 60_000_000_000, 60_000_000_999
    parts = range_predicates("id", low, high, 4)
    assert parts == ["id < 60000000250 OR id IS NULL", "id >= 60000000250 AND id < 60000000500",
                     "id >= 60000000500 AND id < 60000000750", "id >= 60000000750"]


@pytest.mark.parametrize("master, local", [("local", True), ("local[8]", True), ("local-cluster[3,2,1024]", False), ("yarn", False)])
def test_only_one_process_may_use_a_temporary_folder(master, local):
    assert is_local(master) is local


def test_untaxed_charges_and_tax_by_state(spark):
    day = dt.datetime(2024, 11, 4)
    line = {"ctcr_batch_prog_dt": day, "posting_date": day, "acnt_type": "A", "cr_dr_ind": "DR", "logical_acnt": "UNBILLED", "activity_type": "CHGR"}
    element = {"product_code": "D1", "product_issue_num": 2024, "cr_dr_type": "CHRG"}
    t = tables(
        spark, invoice_lines=[],
        journal=[{**line, "journal_id": 1, "account_id": 7, "ar_entity_id": 11, "activity_amt": D(100)},
                 {**line, "journal_id": 2, "account_id": 7, "ar_entity_id": 12, "activity_amt": D(8), "activity_type": "TAXC", "logical_acnt": "TAX-LIAB"},
                 {**line, "journal_id": 3, "account_id": 8, "ar_entity_id": 13, "activity_amt": D(60)}],
        charge_elements=[{**element, "cr_dr_element_id": 11, "account_id": 7, "mbs_kgen_record_id": "K000000000000001", "cr_dr_amt": D(100)},
                         {**element, "cr_dr_element_id": 12, "account_id": 7, "mbs_kgen_record_id": "T000000000000001", "cr_dr_amt": D(8),
                          "cr_dr_type": "TAX", "taxable_element_id": 11},
                         {**element, "cr_dr_element_id": 13, "account_id": 8, "mbs_kgen_record_id": "K000000000000002", "cr_dr_amt": D(60)}],
        billing_accounts=[{"billing_account_id": 7, "state_abbr": "TX"}, {"billing_account_id": 8, "state_abbr": "OK"}])
    assert [(r["account_id"], r["je_amt"]) for r in tax.untaxed_charges(t, "2025-01-02").collect()] == [(8, D(60))]
    by_state = {r["cust_state"]: (r["charge_amount"], r["charge_tax_amount"], r["taxed_rows"], r["tax_rate"])
                for r in tax.tax_by_state_month(t, "2025-01-02").collect()}
    assert by_state == {"TX": (D(100), D(8), 1, 0.08), "OK": (D(60), D(0), 0, 0.0)}


def test_market_rates_match_a_plain_recount(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    items, prices, schedules = (t[n].collect() for n in ("customer_items", "tier_prices", "product_schedules"))
    wanted = {(r.pob_productcode, r.pob_dirissuenumber, r.pob_udac) for r in items
              if r.collection_code == "20241001-20240331" and r.ssp_use_flg == 0 and r.pob_producttype not in ("O", "V", None)}
    seen = {}
    for p in prices:
        if p.isdeleted == 0 and p.directory_number and p.list_price is not None and (p.directory_number, p.dir_issue, p.udac) in wanted:
            for s in schedules:
                if s.isdeleted == 0 and (s.directory_code, s.directory_issue_num) == (p.directory_number, p.dir_issue):
                    seen.setdefault((p.udac, s.directory_tier), set()).add(p.list_price * 12)
    defaults = [p for p in prices if p.isdeleted == 0 and not p.directory_number]

    def number(text):
        return None if text is None else [D(x) for x in text.split(" to ")]

    got = jobs.tiered_market_rates(spark, f"{data_root}/sf0.001").collect()
    want = [(u, tier, sorted({min(v), max(v)})) for (u, tier), v in seen.items()]
    want += [(p.udac, p.directory_tier, None if p.list_price is None else [p.list_price]) for p in defaults]
    assert seen and Counter((u, tier, tuple(v or ())) for u, tier, v in want) == Counter((r.pob_udac, r.directory_tier, tuple(number(r.rate) or ())) for r in got)
