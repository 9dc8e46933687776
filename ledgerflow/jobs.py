"""Job entry points over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<base>/<table>.parquet``, files or directories) and runs one job with its
standard parameters, returning the result DataFrame.  Pass other parameters by
calling the plan functions in :mod:`ledgerflow.plans` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import (
    allocation, close, contracts, gl, ingest, invoices, journal, journal_history, obligations, orders, rates,
    revenue_changes, rule_conflicts, subledger, suggest, tax,
)
from ledgerflow.sources import Tables
from ledgerflow.sources.remote import land_sales_snapshot
from ledgerflow.sources.sinks import output_root, write_snapshot, write_subledger_snapshot
from ledgerflow.streaming import jobs as streams


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _written(spark: SparkSession, job: str, base: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a new snapshot version of the job's output and return what was written."""
    return spark.read.parquet(write_snapshot(df, output_root(spark, job, base), job)).select(*df.columns)


# GL assignment
def gl_journal_extract(spark: SparkSession, base: str) -> DataFrame:
    return gl.gl_journal_extract(_t(spark, base))


def gl_account_activity(spark: SparkSession, base: str) -> DataFrame:
    return gl.gl_account_activity(_t(spark, base))


def gl_account_activity_default(spark: SparkSession, base: str) -> DataFrame:
    return gl.gl_account_activity_default(_t(spark, base))


def gl_rule_matrix(spark: SparkSession, base: str) -> DataFrame:
    return gl.gl_rule_matrix(_t(spark, base))


def gl_unassigned_lines(spark: SparkSession, base: str) -> DataFrame:
    return gl.gl_unassigned_lines(_t(spark, base))


def gl_rule_ties(spark: SparkSession, base: str) -> DataFrame:
    return gl.gl_rule_ties(_t(spark, base))


def gl_trial_balance(spark: SparkSession, base: str) -> DataFrame:
    return gl.gl_trial_balance(_t(spark, base))


def gl_rule_usage(spark: SparkSession, base: str) -> DataFrame:
    return gl.gl_rule_usage(_t(spark, base))


# Journal activity and quality
def journal_net_by_account_month(spark: SparkSession, base: str) -> DataFrame:
    return journal.journal_net_by_account_month(_t(spark, base))


def journal_validation_report(spark: SparkSession, base: str) -> DataFrame:
    return journal.journal_validation_report(_t(spark, base))


def journal_repeat_report(spark: SparkSession, base: str) -> DataFrame:
    return journal.journal_repeat_report(_t(spark, base))


def late_journal_postings(spark: SparkSession, base: str) -> DataFrame:
    return journal.late_journal_postings(_t(spark, base))


def orphan_journal_accounts(spark: SparkSession, base: str) -> DataFrame:
    return journal.orphan_journal_accounts(_t(spark, base))


def top_billing_accounts(spark: SparkSession, base: str) -> DataFrame:
    return journal.top_billing_accounts(_t(spark, base))


def approx_distinct_accounts(spark: SparkSession, base: str) -> DataFrame:
    return journal.approx_distinct_accounts(_t(spark, base))


def journal_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return journal.journal_amount_quantiles(_t(spark, base))


# Charges and tax
def charge_tax_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return tax.charge_tax_reconciliation(_t(spark, base))


def charge_tax_report(spark: SparkSession, base: str) -> DataFrame:
    """The report table behind the tax dashboard, written as a new snapshot."""
    return _written(spark, "charge_tax_report", base, tax.charge_tax_report(_t(spark, base)))


def untaxed_charges(spark: SparkSession, base: str) -> DataFrame:
    return tax.untaxed_charges(_t(spark, base))


def tax_by_state_month(spark: SparkSession, base: str) -> DataFrame:
    return tax.tax_by_state_month(_t(spark, base))


# Invoices
def invoice_detail_for_month(spark: SparkSession, base: str) -> DataFrame:
    return invoices.invoice_detail_for_month(_t(spark, base))


def invoice_file_versions(spark: SparkSession, base: str) -> DataFrame:
    return invoices.invoice_file_versions(_t(spark, base))


def invoice_charge_differences(spark: SparkSession, base: str) -> DataFrame:
    return invoices.invoice_charge_differences(_t(spark, base))


# Contract audits
def contract_amount_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return contracts.contract_amount_mismatches(_t(spark, base))


def contract_mismatch_summary(spark: SparkSession, base: str) -> DataFrame:
    return contracts.contract_mismatch_summary(_t(spark, base))


def latest_crm_prices(spark: SparkSession, base: str) -> DataFrame:
    return contracts.latest_crm_prices(_t(spark, base))


def unpriced_obligations(spark: SparkSession, base: str) -> DataFrame:
    return contracts.unpriced_obligations(_t(spark, base))


def crm_price_changes(spark: SparkSession, base: str) -> DataFrame:
    return contracts.crm_price_changes(_t(spark, base))


def obligation_group_net_totals(spark: SparkSession, base: str) -> DataFrame:
    return contracts.obligation_group_net_totals(_t(spark, base))


def autorenewal_links(spark: SparkSession, base: str) -> DataFrame:
    return contracts.autorenewal_links(_t(spark, base))


def flag_autorenewals(spark: SparkSession, base: str) -> DataFrame:
    """The updated obligations table, written as a new snapshot (never over its input)."""
    return _written(spark, "flag_autorenewals", base, contracts.flag_autorenewals(_t(spark, base)))


# Revenue subledger
def revenue_waterfall(spark: SparkSession, base: str) -> DataFrame:
    return subledger.revenue_waterfall(_t(spark, base))


def pending_revenue_by_book_month(spark: SparkSession, base: str) -> DataFrame:
    return subledger.pending_revenue_by_book_month(_t(spark, base))


def revenue_by_period(spark: SparkSession, base: str) -> DataFrame:
    return subledger.revenue_by_period(_t(spark, base))


def asset_liability_position(spark: SparkSession, base: str) -> DataFrame:
    return subledger.asset_liability_position(_t(spark, base))


def asset_liability_history(spark: SparkSession, base: str) -> DataFrame:
    return subledger.asset_liability_history(_t(spark, base))


def deferred_revenue_billing_entries(spark: SparkSession, base: str) -> DataFrame:
    """The billing-side extract for the ledger load, written as a new snapshot."""
    return _written(spark, "deferred_revenue_billing_entries", base,
                    subledger.deferred_revenue_billing_entries(_t(spark, base)))


def deferred_revenue_release_entries(spark: SparkSession, base: str) -> DataFrame:
    """The release-side extract for the ledger load, written as a new snapshot."""
    return _written(spark, "deferred_revenue_release_entries", base,
                    subledger.deferred_revenue_release_entries(_t(spark, base)))


def deferred_revenue_rollforward(spark: SparkSession, base: str) -> DataFrame:
    return subledger.deferred_revenue_rollforward(_t(spark, base))


def schedule_vs_recognised(spark: SparkSession, base: str) -> DataFrame:
    return subledger.schedule_vs_recognised(_t(spark, base))


def journal_entry_balance_check(spark: SparkSession, base: str) -> DataFrame:
    return subledger.journal_entry_balance_check(_t(spark, base))


def posted_lines_without_je(spark: SparkSession, base: str) -> DataFrame:
    return subledger.posted_lines_without_je(_t(spark, base))


def items_with_multiple_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return subledger.items_with_multiple_forecasts(_t(spark, base))


def late_subledger_postings(spark: SparkSession, base: str) -> DataFrame:
    return subledger.late_subledger_postings(_t(spark, base))


def approx_items_per_period(spark: SparkSession, base: str) -> DataFrame:
    return subledger.approx_items_per_period(_t(spark, base))


def schedule_period_labels(spark: SparkSession, base: str) -> DataFrame:
    return subledger.schedule_period_labels(_t(spark, base))


def load_subledger_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Write the four normalised subledger tables; return the revenue items as written."""
    paths = write_subledger_snapshot(spark, base, output_root(spark, "load_subledger_snapshot", base))
    written = Tables(spark, overrides={"revenue_items": spark.read.parquet(paths["revenue_items"])})
    return subledger.load_subledger_snapshot(written)


# Allocation
def allocation_intervals(spark: SparkSession, base: str) -> DataFrame:
    return allocation.allocation_intervals(_t(spark, base))


def allocation_amounts(spark: SparkSession, base: str) -> DataFrame:
    return allocation.allocation_amounts(_t(spark, base))


def allocation_detail(spark: SparkSession, base: str) -> DataFrame:
    return allocation.allocation_detail(_t(spark, base))


def bundle_allocation_totals(spark: SparkSession, base: str) -> DataFrame:
    return allocation.bundle_allocation_totals(_t(spark, base))


# Loading
def ingest_billing_journal(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_billing_journal(spark, base, output_root(spark, "ingest_billing_journal", base))


# Streams: each runs over the files present now and returns its result table.
def journal_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    return streams.run_journal_stream_ingest(spark, base, output_root(spark, "journal_stream_ingest", base))


def journal_stream_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return streams.run_journal_stream_daily_totals(
        spark, base, output_root(spark, "journal_stream_daily_totals", base))


def journal_stream_gl_assignment(spark: SparkSession, base: str) -> DataFrame:
    return streams.run_journal_stream_gl_assignment(
        spark, base, output_root(spark, "journal_stream_gl_assignment", base))


def sales_stream_renewal_detection(spark: SparkSession, base: str) -> DataFrame:
    return streams.run_sales_stream_renewal_detection(
        spark, base, output_root(spark, "sales_stream_renewal_detection", base))


def schedule_stream_pending_revenue(spark: SparkSession, base: str) -> DataFrame:
    return streams.run_schedule_stream_pending_revenue(
        spark, base, output_root(spark, "schedule_stream_pending_revenue", base))


def invoice_stream_latest_versions(spark: SparkSession, base: str) -> DataFrame:
    return streams.run_invoice_stream_latest_versions(
        spark, base, output_root(spark, "invoice_stream_latest_versions", base))


# Month-end set, remote feed snapshot, account suggestion
def month_end_close_run(spark: SparkSession, base: str) -> DataFrame:
    return close.month_end_close_run(spark, base, output_root(spark, "month_end_close_run", base))


def sales_feed_remote_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Land the sales feed as a partitioned snapshot.

    On a cluster the feed comes from :func:`ledgerflow.sources.remote.read_remote_sales`
    (a partitioned JDBC read); here the sales table in ``base`` is that feed.
    """
    feed = _t(spark, base)["sales_txns"]
    path = land_sales_snapshot(feed, output_root(spark, "sales_feed_remote_snapshot", base))
    landed = spark.read.parquet(path)
    return landed.select(*[F.col(c) for c in feed.columns if c != "source_system"],
                         F.col("source_system").cast("string"), F.col("created_month").cast("string"))


def gl_account_suggestion(spark: SparkSession, base: str) -> DataFrame:
    return suggest.gl_account_suggestion(_t(spark, base))


# Orders and accounts across tables
def linked_customer_orders(spark: SparkSession, base: str) -> DataFrame:
    return orders.linked_customer_orders(_t(spark, base))


def obligation_revenue_schedule(spark: SparkSession, base: str) -> DataFrame:
    """The schedule; obligations with unusable dates are written beside it with the reason."""
    t = _t(spark, base)
    write_snapshot(orders.quarantined_obligations(t), output_root(spark, "obligation_revenue_schedule", base), "quarantine")
    return orders.obligation_revenue_schedule(t)


def order_revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_revenue_reconciliation(_t(spark, base))


def receivables_ageing(spark: SparkSession, base: str) -> DataFrame:
    return orders.receivables_ageing(_t(spark, base))


def sales_outside_market_range(spark: SparkSession, base: str) -> DataFrame:
    return orders.sales_outside_market_range(_t(spark, base))


def allocate_transaction_price(spark: SparkSession, base: str) -> DataFrame:
    return allocation.allocate_transaction_price(_t(spark, base))


def tiered_market_rates(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rates.tiered_market_rates(t["customer_items"], t["tier_prices"], t["product_schedules"], "20241001-20240331")


# Obligations over time
def price_at_booking(spark: SparkSession, base: str) -> DataFrame:
    return obligations.price_at_booking(_t(spark, base))


def overlapping_item_terms(spark: SparkSession, base: str) -> DataFrame:
    return obligations.overlapping_item_terms(_t(spark, base))


def obligation_item_links(spark: SparkSession, base: str) -> DataFrame:
    """Items of billed obligations, found without their keys; how well that agrees with the keys is written beside it."""
    t = _t(spark, base)
    billed = t["obligations"].filter((F.col("pob_source") == F.lit("KGEN")) & (F.col("status") == F.lit("C"))
                                     & (F.col("pob_transactionamount") > F.lit("0.01").cast("decimal(19,4)")))
    links = _written(spark, "obligation_item_links", base, obligations.item_links(billed, t["sales_txns"]))
    items = t["sales_txns"].filter(F.col("source_system") == F.lit("KGEN")).select("sv_item_id").distinct()
    known = billed.select("id", F.col("pob_svitemid").alias("sv_item_id")).join(items, "sv_item_id", "left_semi")
    write_snapshot(obligations.link_quality(links, known), output_root(spark, "obligation_item_links", base), "quality")
    return links


# Rules, journal and revenue
def gl_rule_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return rule_conflicts.gl_rule_conflicts(_t(spark, base))


def month_end_balances_as_known(spark: SparkSession, base: str) -> DataFrame:
    return journal_history.month_end_balances_as_known(_t(spark, base))


def active_accounts_by_month_range(spark: SparkSession, base: str) -> DataFrame:
    """Monthly summaries are stored first; every range is answered from them."""
    stored = _written(spark, "active_accounts_by_month_range", base, journal_history.account_sketches(_t(spark, base)))
    return journal_history.active_accounts_by_month_range(stored)


def unusual_journal_lines(spark: SparkSession, base: str) -> DataFrame:
    return journal_history.unusual_journal_lines(_t(spark, base))


def revenue_true_up_entries(spark: SparkSession, base: str) -> DataFrame:
    """The entries, written as a journal to post."""
    return _written(spark, "revenue_true_up_entries", base, revenue_changes.revenue_true_up_entries(_t(spark, base)))


def reallocated_revenue_schedule(spark: SparkSession, base: str) -> DataFrame:
    return revenue_changes.reallocated_revenue_schedule(_t(spark, base))


def late_tax_alerts(spark: SparkSession, base: str) -> DataFrame:
    return streams.run_late_tax_alerts(spark, base, output_root(spark, "late_tax_alerts", base))
