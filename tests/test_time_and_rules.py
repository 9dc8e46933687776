"""Hand-computed and brute-force cases of the jobs over time, rule conflicts and revenue corrections.

Ids, codes and amounts are made up for these tests.
"""

import datetime as dt
import itertools
import os
import random
from decimal import Decimal as D

from pyspark.sql import functions as F
from test_cases import tables

from ledgerflow import jobs
from ledgerflow.plans import obligations, revenue_changes, rule_conflicts
from ledgerflow.sources import Tables


def at(day, hour=0):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)


def test_price_in_force_at_the_instant_of_booking(spark):
    price = {"source_system": "SFDC", "status": "P", "transaction_type": "N", "status_name": "Open", "order_id": "A", "sv_item_id": "1"}
    sales = [{**price, "id": i, "created_date": at(d), "transaction_amount": D(a), **more} for i, d, a, more in [
        (1, 0, 10, {}), (2, 40, 20, {}), (3, 40, 30, {}), (4, 41, 99, {"is_coupon": "Y"}), (5, 100, 50, {}), (6, 41, 0, {}),
        (7, 0, 70, {"sv_item_id": None}), (8, 41, 99, {"status_name": None})]]
    pob = {"pob_source": "SFDC", "pob_svorderid": "A", "pob_svitemid": "1"}
    booked = [{**pob, "id": 1, "created_date": at(-1)}, {**pob, "id": 2, "created_date": at(0)}, {**pob, "id": 3, "created_date": at(40)},
              {**pob, "id": 4, "created_date": at(95)}, {**pob, "id": 5, "created_date": at(500)},
              {**pob, "id": 6, "created_date": at(50), "pob_svitemid": None}, {**pob, "id": 7, "created_date": at(50), "pob_source": "KGEN"}]
    got = {r.id: r.price_id for r in obligations.price_at_booking(tables(spark, obligations=booked, sales_txns=sales)).collect()}
    assert got == {1: None, 2: 1, 3: 3, 4: 3, 5: 5, 6: None}


def test_overlapping_terms_give_each_pair_once(spark):
    pob = {"status": "C", "pob_svorderid": "A", "pob_svitemid": "1", "pob_transactionamount": D(5)}
    terms = [("20240101", "20241231"), ("20241231", "20250105"), ("20250106", "20250110"), ("20240101", "20241231"),
             ("20240101", "20241231"), ("20240231", "20240401"), ("20240601", "20240101"), ("2024060", "20240701")]
    rows = [{**pob, "id": i, "pob_revenuestart": s, "pob_revenueend": e} for i, (s, e) in enumerate(terms)]
    rows += [{**rows[0], "id": 20, "pob_svitemid": " "}, {**rows[0], "id": 21, "pob_svitemid": " "}, {**rows[0], "id": 22, "exclude_n": "Y"}]
    got = {(r.first_id, r.second_id, r.overlap_days) for r in obligations.overlapping_item_terms(tables(spark, obligations=rows)).collect()}
    assert got == {(0, 3, 366), (0, 4, 366), (3, 4, 366), (0, 1, 1), (1, 3, 1), (1, 4, 1)}


def test_snapshot_changes_equal_a_full_comparison(spark):
    rng = random.Random(1)
    old = {i: (i, rng.choice([None, "", "a", "a "]), rng.choice([None, 1, 2])) for i in range(0, 300, 2)}
    new = {i: r if rng.random() < 0.9 else (i, rng.choice([None, "", "a"]), None) for i, r in old.items() if i % 50}
    new |= {i: (i, "new", 1) for i in (301, 77)}
    frame = lambda rows: spark.createDataFrame(list(rows.values()), "id long, b string, c int")
    want = {(i, "UPDATE" if i in old and i in new else "INSERT" if i in new else "DELETE",
             tuple(c for c, x, y in zip("ibc", old[i], new[i]) if x != y) if i in old and i in new else ())
            for i in old.keys() | new.keys() if old.get(i) != new.get(i)}
    found = lambda a, b: {(r.id, r.change, tuple(r.changed_columns)) for r in obligations.snapshot_changes(a, b, size=16).collect()}
    assert found(frame(old), frame(new)) == want
    swap = {"INSERT": "DELETE", "DELETE": "INSERT", "UPDATE": "UPDATE"}
    assert found(frame(new), frame(old)) == {(i, swap[c], names) for i, c, names in want}
    assert found(frame(old), frame(old)) == set()


def test_item_links_need_no_keys(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    billed = t["obligations"].filter("pob_source = 'KGEN' AND status = 'C' AND pob_transactionamount > 0.01")
    hidden = billed.drop("order_code", "pob_code", "pob_svorderid", "pob_svitemid", "serial_id")
    items = t["sales_txns"].filter("source_system = 'KGEN'").select("sv_item_id").distinct()
    known = billed.select("id", F.col("pob_svitemid").alias("sv_item_id")).join(items, "sv_item_id", "left_semi")
    quality = obligations.link_quality(obligations.item_links(hidden, t["sales_txns"]), known).first()
    assert quality.known > 200 and quality.precision >= 0.9 and quality.recall >= 0.75


def test_conflicts_equal_trying_every_line(spark):
    """Three attributes with three values each: every possible line is matched against the rules."""
    rng, used = random.Random(4), ("acnt_type", "acnt_sub_type", "charging_type")
    rules = [{"logical_account": "L", "gl_physical_acnt": str(i % 6), "effective_to_date": at(9999), **dict.fromkeys(rule_conflicts.PATTERN, "*"),
              **{c: rng.choice("**ab") for c in used}} for i in range(14)]
    weights = {"acnt_type": 8, "acnt_sub_type": 9, "charging_type": 9}
    priority = {"gl_logical_acnt": "L", "effective_to_date": at(9999), "account_type_prty": 8, "acnt_sub_type_prty": 9, "charging_type_prty": 9}
    got = {(*(r[c] for c in used), r.first_account, r.second_account, r.score) for r in rule_conflicts.gl_rule_conflicts(
        tables(spark, gl_rules=rules, gl_priorities=[priority])).collect()}
    score = lambda r: sum(2 ** (10 - weights[c]) for c in used if r[c] != "*")
    want = set()
    for line in itertools.product("abz", repeat=3):
        hits = [r for r in rules if all(r[c] in ("*", v) for c, v in zip(used, line))]
        top = [r for r in hits if score(r) == max(map(score, hits))]
        want |= {(*(b[c] if a[c] == "*" else a[c] for c in used), a["gl_physical_acnt"], b["gl_physical_acnt"], score(a))
                 for a in top for b in top if a["gl_physical_acnt"] < b["gl_physical_acnt"]}
    assert want and got == want


def test_account_estimates_stay_within_their_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = jobs.active_accounts_by_month_range(spark, base).collect()
    seen = {}
    for r in Tables(spark, base)["journal"].select("logical_acnt", F.trunc("ctcr_batch_prog_dt", "month").alias("m"), "account_id").distinct().collect():
        seen.setdefault(r[0], {}).setdefault(r.m, set()).add(r.account_id)
    assert len({(r[0], r[1], r[2]) for r in got}) == len(got)
    for r in got:
        exact = len(set().union(*(a for m, a in seen[r.logical_acnt].items() if r.from_month <= m <= r.to_month)))
        assert exact and abs(r.accounts - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_true_up_leaves_nothing_to_correct(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    entries = revenue_changes.revenue_true_up_entries(t)
    sides = entries.groupBy("sxrevitemid").agg(F.sum(F.when(F.col("sxtype") == "D", F.col("amount")).otherwise(-F.col("amount"))).alias("net"))
    assert entries.count() > 0 and sides.filter("net <> 0").isEmpty()
    posted = entries.select("sxrevitemid", "acct_type_code", "sxtype", F.col("amount").cast("decimal(19,4)").alias("sxtransactionalamt"),
                            F.lit("STD").alias("book_code"), F.lit(dt.datetime(2025, 2, 28)).cast("timestamp_ntz").alias("period_enddate"),
                            *(F.lit("N").alias(c) for c in ("sxrowdeleted", "je_rowdeleted", "detail_rowdeleted")))
    after = t["subledger_entries"].unionByName(posted, allowMissingColumns=True)
    rest = revenue_changes.revenue_true_up_entries({**{n: t[n] for n in ("revenue_items", "schedule_lines")}, "subledger_entries": after})
    assert rest.isEmpty()


def test_reallocated_months_add_up_to_the_price(spark):
    bundle = {"sxbundleid": 1, "bundle_rowdeleted": "N", "sxrowdeleted": "N", "sxstatus": "A", "bundle_status": "A", "sxallocdate": at(10, 5),
              "sxrevitemid": 7, "sxorigamount": D(100), "sxfmv": D(1), "sxallocamount": D(90)}
    line = {"sxrowdeleted": "N", "forecast_rowdeleted": "N", "forecast_status": "A", "sxrevenueitemid": 7, "sxtrxamount": D(10)}
    days = [9, 10, 20, 31, 60]
    lines = [{**line, "sxid": i, "sxrecognitiondate": at(d)} for i, d in enumerate(days)]
    got = [tuple(r)[2:] for r in revenue_changes.reallocated_revenue_schedule(
        tables(spark, allocation_lines=[bundle], schedule_lines=lines)).orderBy("revenue_month").collect()]
    # 100 over 20, 10 and 10: 50 through January, 75 through February, all in March.
    assert got == [(dt.date(2024, 1, 1), 20, 50, 30), (dt.date(2024, 2, 1), 10, 25, 15), (dt.date(2024, 3, 1), 10, 25, 15)]
