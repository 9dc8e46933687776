"""Job results do not depend on the session or process time zone.

Table times carry no zone, so report bounds are zone-free literals; a run
under another session and process time zone must return the same rows.
"""

import os
import time

import pytest

from ledgerflow import jobs

JOBS = ("gl_journal_extract", "invoice_detail_for_month", "contract_amount_mismatches",
        "charge_tax_reconciliation", "deferred_revenue_release_entries", "late_journal_postings",
        "flag_autorenewals", "revenue_by_period")


def rows(spark, base):
    return {n: sorted(tuple(str(v) for v in r) for r in getattr(jobs, n)(spark, base).collect()) for n in JOBS}


def test_results_equal_across_time_zones(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(base):
        pytest.skip("sf0.01 not present")
    before_tz = os.environ.get("TZ")
    before_session = spark.conf.get("spark.sql.session.timeZone")
    utc = rows(spark, base)
    try:
        os.environ["TZ"] = "Asia/Tokyo"
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = rows(spark, base)
    finally:
        if before_tz is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = before_tz
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", before_session)
    assert other == utc
