"""Hand-computed cases: tiny tables built here, expected values worked out by hand.

Every table is built with its declared schema; columns a case does not need
stay NULL.  Ids, codes and amounts are made up for these tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.plans import allocation, subledger, tax
from ledgerflow.sources import Tables
from ledgerflow.sources.schemas import SCHEMAS
from ledgerflow.sources.tables import normalise

LIVE = dt.datetime(2030, 1, 1)
GONE = dt.datetime(2020, 1, 1)


def table(spark, name, rows):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return normalise(spark.createDataFrame(data, schema), name)


def tables(spark, **named_rows):
    return Tables(spark, overrides={n: table(spark, n, rows) for n, rows in named_rows.items()})


# ---------------------------------------------------------------------------
# GL assignment
# ---------------------------------------------------------------------------

def gl_tables(spark):
    rule = {"logical_account": "UNBILLED", "effective_to_date": LIVE,
            **{c: "*" for c in ("acnt_type", "acnt_sub_type", "charging_type", "payment_method", "reason_code",
                                "deposit_bank_code", "business_entity", "section_category", "product_type",
                                "channel_code")}}
    rules = [
        {**rule, "gl_physical_acnt": "10000"},
        {**rule, "acnt_type": "A", "gl_physical_acnt": "12125"},
        {**rule, "acnt_type": "A", "charging_type": "LFC", "gl_physical_acnt": "40100"},
        {**rule, "acnt_type": "A", "product_type": "V", "gl_physical_acnt": "40200"},
        {**rule, "acnt_type": "N", "charging_type": "NULL", "gl_physical_acnt": "40300"},
        {**rule, "acnt_type": "R", "gl_physical_acnt": "99999", "effective_to_date": GONE},
    ]
    prio = [{"gl_logical_acnt": "UNBILLED", "account_type_prty": 1, "acnt_sub_type_prty": 2,
             "charging_type_prty": 3, "product_type_prty": 3, "effective_to_date": LIVE}]
    day = dt.datetime(2024, 10, 5, 9, 30)

    def line(jid, acnt, charging, product):
        return {"journal_id": jid, "trans_id": jid, "account_id": 7, "ctcr_batch_prog_dt": day,
                "activity_type": "CHGR", "logical_acnt": "UNBILLED", "acnt_type": acnt, "acnt_sub_type": "S",
                "charging_type": charging, "product_type": product, "cr_dr_ind": "DR",
                "activity_amt": Decimal("10.00")}
    journal = [line(1, "A", "ACC", "Y"), line(1, "A", "ACC", "Y"), line(2, "A", "LFC", "V"),
               line(3, "N", None, "Y"), line(4, "R", "ACC", "Y"), line(5, None, "ACC", "Y")]
    return tables(spark, journal=journal, gl_rules=rules, gl_priorities=prio)


# ---------------------------------------------------------------------------
# Tax, invoices, rates
# ---------------------------------------------------------------------------

def test_each_charge_group_gets_the_whole_tax(spark):
    day = dt.datetime(2024, 11, 4)
    base = {"account_id": 7, "ctcr_batch_prog_dt": day, "posting_date": day, "acnt_type": "A",
            "charging_type": "REG", "reason_code": "NEW", "cr_dr_ind": "DR"}
    journal = [
        {**base, "journal_id": 1, "trans_id": 1, "ar_entity_id": 11, "activity_type": "CHGR",
         "logical_acnt": "UNBILLED", "activity_amt": Decimal("100")},
        {**base, "journal_id": 2, "trans_id": 2, "ar_entity_id": 12, "activity_type": "CHGR",
         "logical_acnt": "UNBILLED", "activity_amt": Decimal("50")},
        {**base, "journal_id": 3, "trans_id": 3, "ar_entity_id": 13, "activity_type": "TAXC",
         "logical_acnt": "TAX-LIAB", "activity_amt": Decimal("8")},
    ]
    element = {"account_id": 7, "mbs_kgen_record_id": "K0000000000012345", "product_code": "D1",
               "product_issue_num": 2024}
    elements = [{**element, "cr_dr_element_id": 11, "cr_dr_type": "CHRG", "cr_dr_amt": Decimal("100")},
                {**element, "cr_dr_element_id": 12, "cr_dr_type": "ADJ", "cr_dr_amt": Decimal("50")},
                {**element, "cr_dr_element_id": 13, "cr_dr_type": "TAX", "cr_dr_amt": Decimal("8"),
                 "taxable_element_id": 11}]
    t = tables(spark, journal=journal, charge_elements=elements,
               billing_accounts=[{"billing_account_id": 7, "state_abbr": "TX"}], invoice_lines=[])
    rows = tax.charge_tax_report(t, "2025-01-02").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["charge_amount"], r["charge_tax_amount"], r["cust_city"], r["cust_state"], r["tax_charged"]) == \
        (Decimal("150.0000"), Decimal("16.0000"), "UNK", "TX", "Y")


@pytest.mark.parametrize("as_of,start", [("2024-08-01", dt.datetime(2022, 7, 1)), ("2024-08-02", dt.datetime(2023, 7, 1)),
                                          ("2025-01-01", dt.datetime(2024, 7, 1)), ("2025-01-02", dt.datetime(2023, 7, 1))])
def test_tax_window_start(as_of, start):
    from ledgerflow.functions import fiscal_lookback_start
    assert fiscal_lookback_start(as_of) == start


def test_rate_range_and_default_text(spark):
    from ledgerflow.plans.rates import tiered_market_rates
    items = spark.createDataFrame([("D1", 2024, "BLX", "Y", "C1", 0)],
                                  "pob_productcode string, pob_dirissuenumber int, pob_udac string, "
                                  "pob_producttype string, collection_code string, ssp_use_flg int")
    prices = spark.createDataFrame(
        [("BLX", "D1", 2024, Decimal("10"), "T1", 0), ("BLX", "D1", 2024, Decimal("12.5"), "T1", 0),
         ("BLX", None, None, Decimal("0.5"), "T1", 0)],
        "udac string, directory_number string, dir_issue int, list_price decimal(19,4), directory_tier string, "
        "isdeleted int")
    schedules = spark.createDataFrame([("D1", 2024, "T1", 0)],
                                      "directory_code string, directory_issue_num int, directory_tier string, isdeleted int")
    got = [(r["key"], r["rate"]) for r in tiered_market_rates(items, prices, schedules, "C1").collect()]
    assert got == [("BLXT1", "120 to 150"), ("BLXT1", ".5")]


# ---------------------------------------------------------------------------
# Contract audits
# ---------------------------------------------------------------------------

def pob(**kw):
    base = {"order_code": "O1", "pob_code": "P", "pob_source": "SFDC", "pob_alloc_map": "O", "pob_producttype": "Y",
            "status": "C", "pob_svorderid": "SO1", "pob_svitemid": "SI1", "created_date": dt.datetime(2022, 9, 1)}
    return {**base, **kw}


def sale(**kw):
    base = {"source_system": "SFDC", "status": "P", "order_id": "SO1", "sv_item_id": "SI1", "transaction_type": "N",
            "status_name": "Done", "created_date": dt.datetime(2022, 9, 1)}
    return {**base, **kw}


# ---------------------------------------------------------------------------
# Subledger and allocation
# ---------------------------------------------------------------------------

def test_allocation_intervals_and_amounts(spark):
    line = {"order_group_code": "ORD1~20241001~1-O", "order_group_id": 1, "sxstatus": "A", "bundle_status": "A",
            "sxrowdeleted": "N", "bundle_rowdeleted": "N", "sxorigamount": Decimal("100.01")}
    rows = [{**line, "sxbundleid": 1, "sxrevitemid": 1, "sxallocdate": dt.datetime(2024, 10, 1), "sxremainingpct": Decimal("50")},
            {**line, "sxbundleid": 2, "sxrevitemid": 2, "sxallocdate": dt.datetime(2024, 11, 1)},
            {**line, "sxbundleid": 3, "sxrevitemid": 3, "sxallocdate": dt.datetime(2024, 11, 2), "sxexcluded": "y "}]
    t = tables(spark, allocation_lines=rows)
    spans = sorted((r["sxbundleid"], str(r["alloc_begin"]), str(r["alloc_end"]))
                   for r in allocation.allocation_intervals(t, "2024-12-15").collect())
    assert spans == [(1, "2024-10-01", "2024-10-31"), (3, "2024-11-02", "2024-12-15")]
    amounts = {r["sxbundleid"]: r["amount_to_allocate"] for r in allocation.allocation_amounts(t).collect()}
    assert amounts == {1: Decimal("50.0100"), 2: Decimal("100.0100"), 3: Decimal("0.0000")}


def test_schedule_labels(spark):
    rec = dt.datetime(2024, 10, 15)
    line = {"sxrevforecastid": 1, "sxrevenueitemid": 1, "forecast_status": "A", "forecast_rowdeleted": "N",
            "sxrecognitiondate": rec, "sxtrxamount": Decimal("1"), "sxstatus": "JE", "sxrowdeleted": "N"}
    lines = [{**line, "sxid": 1, "sxstatus": "P"},
             {**line, "sxid": 2, "sxactualdate": rec, "sxjeentryid": 10},
             {**line, "sxid": 3, "sxactualdate": rec, "sxjeentryid": 11},
             {**line, "sxid": 4, "sxactualdate": rec, "sxjeentryid": 99}]
    entry = {"sxrevitemid": 1, "acct_type_code": "DR", "book_code": "STD", "detail_rowdeleted": "N",
             "je_rowdeleted": "N", "sxrowdeleted": "N", "sxtype": "D"}
    entries = [{**entry, "sxid": 1, "sxjournalentryid": 10, "je_date": dt.datetime(2024, 10, 31)},
               {**entry, "sxid": 2, "sxjournalentryid": 11, "je_date": dt.datetime(2024, 11, 2)}]
    t = tables(spark, schedule_lines=lines, subledger_entries=entries)
    got = {r["sxid"]: r["label"] for r in subledger.schedule_period_labels(t).collect()}
    assert got == {1: "202410-F", 2: "202410-R", 3: "202411-C", 4: "0-R"}


def test_position_of_an_order_group(spark):
    item = {"sxid": 1, "sxbookid": 5, "sxcode": "I1", "sxstatus": "A", "sxrowdeleted": "N",
            "order_group_id": 1, "order_group_code": "ORD1~20241001~N-O", "order_group_status": "A",
            "order_group_rowdeleted": "N"}
    entry = {"sxrevitemid": 1, "sxbookid": 5, "book_code": "STD", "acct_type_code": "DR", "je_rowdeleted": "N",
             "detail_rowdeleted": "N", "sxrowdeleted": "N", "sxacctstr": subledger.POSITION_ACCOUNTS[0],
             "period_code": "2024-06", "period_fiscal_year": 2024, "period_month": 6}
    entries = [{**entry, "sxid": 1, "sxtype": "D", "sxtransactionalamt": Decimal("40")},
               {**entry, "sxid": 2, "sxtype": "C", "sxtransactionalamt": Decimal("100")},
               {**entry, "sxid": 3, "sxtype": "X", "sxtransactionalamt": Decimal("7")}]
    t = tables(spark, revenue_items=[item], subledger_entries=entries)
    got = [tuple(r) for r in subledger.asset_liability_position(t).collect()]
    assert got == [("2024-06", "ORD1~20241001", "Liability", Decimal("-60.0000"))]


def test_create_date_mixes_item_month_and_entry_day(spark):
    item = {"sxid": 1, "sxbookid": 1, "sxcode": "I1", "sxstatus": "A", "sxrowdeleted": "N", "sxsource": "KGEN",
            "producttype": "V", "order_group_id": 1, "order_group_code": "G", "sxcreatedate": dt.datetime(2024, 2, 10)}
    entry = {"sxrevitemid": 1, "sxbookid": 1, "book_code": "STD", "acct_type_code": "DR", "je_rowdeleted": "N",
             "detail_rowdeleted": "N", "sxrowdeleted": "N", "sxtype": "C", "sxtransactionalamt": Decimal("5"),
             "sxacctstr": "BU001-41000", "je_date": dt.datetime(2024, 12, 31), "je_createdate": dt.datetime(2024, 3, 31),
             "period_startdate": dt.datetime(2024, 12, 1), "period_enddate": dt.datetime(2024, 12, 31),
             "sxjournalentryid": 1}
    lines = [{"sxid": 9, "sxrevforecastid": 3, "sxrevenueitemid": 1, "forecast_status": "A", "sxrowdeleted": "N",
              "forecast_rowdeleted": "N", "sxrecognitiondate": dt.datetime(2024, 12, 1), "sxstatus": "P",
              "sxtrxamount": Decimal("1")}]
    t = tables(spark, revenue_items=[item], schedule_lines=lines,
               subledger_entries=[{**entry, "sxid": 1}, {**entry, "sxid": 2, "sxforecastdetid": 9}])
    billing = subledger.deferred_revenue_billing_entries(t, "2025-01-15").collect()
    release = subledger.deferred_revenue_release_entries(t, "2025-01-15").collect()
    assert [r["pob_create_date"] for r in billing] == ["20240231"]
    assert [r["je_type"] for r in billing] == ["AR-UNEARNED"]
    assert [r["je_type"] for r in release] == ["UNEARNED-REVENUE"]
    assert (billing[0]["gl_account"], billing[0]["business_unit"], billing[0]["je_amount"]) == \
        ("41000", "BU001", Decimal("-5.0000"))


def test_waterfall_keeps_null_and_blank_source_apart(spark):
    item = {"sxbookid": 2, "book_code": "ASC606_ME", "sxcode": "I", "sxstatus": "A", "sxrowdeleted": "N",
            "order_group_id": 1, "order_group_code": "G"}
    line = {"sxrevforecastid": 1, "forecast_status": "A", "forecast_rowdeleted": "N", "sxstatus": "P",
            "sxrowdeleted": "N", "sxrecognitiondate": dt.datetime(2024, 10, 1), "sxtrxamount": Decimal("3")}
    t = tables(spark, revenue_items=[{**item, "sxid": 1, "sxsource": None}, {**item, "sxid": 2, "sxsource": ""}],
               schedule_lines=[{**line, "sxid": 1, "sxrevenueitemid": 1}, {**line, "sxid": 2, "sxrevenueitemid": 2}])
    rows = subledger.revenue_waterfall(t).collect()
    assert sorted((r["source_system"], r["amount"]) for r in rows) == [("", Decimal("3.0000")), ("", Decimal("3.0000"))]


def test_revenue_by_period_keeps_hidden_product_apart(spark):
    item = {"sxbookid": 1, "sxcode": "I", "sxstatus": "A", "sxrowdeleted": "N", "order_group_id": 1,
            "order_group_code": "G", "udac": "BLX"}
    entry = {"sxbookid": 1, "book_code": "STD", "acct_type_code": "SALES", "je_rowdeleted": "N",
             "detail_rowdeleted": "N", "sxrowdeleted": "N", "sxtype": "C", "sxacctstr": "BU001-41000",
             "je_date": dt.datetime(2024, 10, 9), "je_code": "JE1", "sxjournalentryid": 1}
    t = tables(spark, revenue_items=[{**item, "sxid": 1, "product_code": "V"}, {**item, "sxid": 2, "product_code": "R"}],
               subledger_entries=[{**entry, "sxid": 1, "sxrevitemid": 1, "sxfunctionalamt": Decimal("10")},
                                  {**entry, "sxid": 2, "sxrevitemid": 2, "sxfunctionalamt": Decimal("20")}])
    got = sorted(r["func_amount"] for r in subledger.revenue_by_period(t, 2024, 10).collect())
    assert got == [Decimal("-20.0000"), Decimal("-10.0000")]
