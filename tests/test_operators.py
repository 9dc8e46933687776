"""Hand-computed cases for the rule, amount, period and update operators.

Rows here are small and built by each test; they include NULLs, blanks,
repeated keys and ties on purpose.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType,
                               TimestampNTZType)

from ledgerflow.functions import (fiscal_lookback_start, month_end_cutoff, signed_amount,
                                  this_month_cutoff, ym_text, ymd_text)
from ledgerflow.operators.common import latest_version, rate_ranges, update_matched, with_net_totals
from ledgerflow.plans.allocation import amount_to_allocate, remaining_pct
from ledgerflow.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2024, 11, 1)
LIVE = dt.datetime(2030, 1, 1)
EXPIRED = dt.datetime(2020, 1, 1)


def rules_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["gl_rules"])


def prio_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["gl_priorities"])


def rule(account, dims, phys, to=LIVE):
    return (account, *dims, phys, to)


STAR = ("*",) * 10


def test_signed_amount_treats_every_other_side_as_credit(spark):
    df = spark.createDataFrame([(Decimal("5.00"), "DR"), (Decimal("5.00"), "CR"), (Decimal("5.00"), None),
                                (Decimal("5.00"), "dr")], "amt decimal(19,4), side string")
    got = [r[0] for r in df.select(signed_amount("amt", "side")).collect()]
    assert got == [Decimal("5.0000"), Decimal("-5.0000"), Decimal("-5.0000"), Decimal("-5.0000")]


def test_date_text_of_null_is_zero_padded(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 10, 0),), (None,)], "d timestamp_ntz")
    got = [(r[0], r[1]) for r in df.select(ymd_text("d"), ym_text("d")).collect()]
    assert got == [("20240305", "202403"), ("00", "0")]


def test_fiscal_lookback_start_and_cutoffs():
    assert fiscal_lookback_start("2025-01-02") == dt.datetime(2023, 7, 1)
    assert fiscal_lookback_start("2025-01-01") == dt.datetime(2024, 7, 1)  # the day before is in December
    assert fiscal_lookback_start("2024-09-15") == dt.datetime(2023, 7, 1)
    assert month_end_cutoff("2024-10") == dt.datetime(2024, 11, 30)
    assert month_end_cutoff("2024-11") == dt.datetime(2024, 12, 31)
    assert this_month_cutoff("2024-02") == dt.datetime(2024, 2, 29)


def test_amount_to_allocate_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([
        (Decimal("10.005"), None, "N"), (Decimal("-10.005"), None, None), (Decimal("200"), Decimal("12.5"), "N"),
        (Decimal("200"), Decimal("12.5"), "Y"), (Decimal("1"), Decimal("33.3333"), "N"),
    ], "sxorigamount decimal(19,4), sxremainingpct decimal(9,4), sxexcluded string")
    got = [(r[0], r[1]) for r in df.select(remaining_pct(), amount_to_allocate()).collect()]
    assert got == [(Decimal("100.0000"), Decimal("10.0100")), (Decimal("100.0000"), Decimal("-10.0100")),
                   (Decimal("12.5000"), Decimal("25.0000")), (Decimal("0.0000"), Decimal("0.0000")),
                   (Decimal("33.3333"), Decimal("0.3300"))]


def test_latest_version_keeps_ties_and_drops_null_keys(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (2, None, "d"), (None, 5, "e"), (3, 1, "f")],
                               "k int, v int, x string")
    assert sorted(r["x"] for r in latest_version(df, ["k"], "v").collect()) == ["b", "c", "f"]


def test_net_totals_drop_zero_groups_and_group_nulls(spark):
    df = spark.createDataFrame([(None, Decimal("10")), (None, Decimal("-10")), ("a", Decimal("0.01")),
                                ("a", Decimal("5")), ("a", Decimal("-1"))], "g string, amt decimal(19,4)")
    rows = with_net_totals(df, ["g"], "amt").collect()
    assert {r["g"] for r in rows} == {"a"}
    r = rows[0]
    assert (r["group_rows"], r["group_net"], r["group_positive"], r["group_penny"], r["group_negative"]) == \
        (3, Decimal("4.0100"), Decimal("5.0000"), Decimal("0.0100"), Decimal("-1.0000"))


def test_update_matched_updates_once_per_row(spark):
    target = spark.createDataFrame([(1, None), (2, "old"), (3, None)], "id long, reason string")
    matched = spark.createDataFrame([(2,), (2,), (3,), (9,)], "id long")
    reason = F.when(F.col("reason").isNull(), F.lit("R")).otherwise(F.concat(F.col("reason"), F.lit("; R")))
    got = sorted(tuple(r) for r in update_matched(target, matched, ["id"], {"reason": reason}).collect())
    assert got == [(1, None), (2, "old; R"), (3, "R")]


def test_rate_ranges_text(spark):
    df = spark.createDataFrame([("A", Decimal("120.0000")), ("A", Decimal("120.0000")), ("B", Decimal("0.5000")),
                                ("B", Decimal("1296.2400"))], "k string, p decimal(19,4)")
    got = {r["k"]: r["rate"] for r in rate_ranges(df, ["k"], "p").collect()}
    assert got == {"A": "120", "B": ".5 to 1296.24"}


def test_declared_schemas_cover_money_as_decimal():
    for name, schema in SCHEMAS.items():
        for f in schema.fields:
            if f.name.endswith("amt") or f.name.endswith("amount"):
                assert isinstance(f.dataType, DecimalType), (name, f.name)
    assert isinstance(SCHEMAS["journal"]["prod_issue_num"].dataType, IntegerType)
    assert isinstance(SCHEMAS["journal"]["ctcr_batch_prog_dt"].dataType, TimestampNTZType)


def test_normalised_snapshot_reads_as_stored_and_pushes_code_filters(spark, data_root, tmp_path):
    import os
    from ledgerflow.plans import subledger
    from ledgerflow.sources import Tables
    from ledgerflow.sources.sinks import write_subledger_snapshot
    src = os.path.join(data_root, "sf0.001")
    paths = write_subledger_snapshot(spark, src, str(tmp_path), version="1")
    snap = str(tmp_path / "snap")
    os.makedirs(snap)
    for name, path in paths.items():
        os.symlink(path, os.path.join(snap, f"{name}.parquet"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    direct = subledger.revenue_by_period(Tables(spark, src))
    from_snapshot = subledger.revenue_by_period(Tables(spark, snap, normalised=True))
    assert direct.collect() == from_snapshot.collect()
    plan = from_snapshot._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(book_code,STD)" in plan
    assert "EqualTo(book_code,STD)" not in direct._jdf.queryExecution().executedPlan().toString()
