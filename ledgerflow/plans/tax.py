"""Charge and tax reconciliation over the billing journal.

Charges and taxes are two legs of the journal, each summed to its own grain,
then paired through a derived sync key (a charge's record characters 2-15, or
an account-level key for service-charge adjustments).  The tax leg is summed
once more to the pairing key before the join, so a charge group receives its
matching tax in one row instead of one row per tax group: the join never fans
out, and a charge row still adds every tax group equal on the key.

The report joins invoice lines, where each matching line repeats a charge row
and multiplies its sums.  Instead of materialising those copies, the invoice
side is counted per (account, record, udac) and the sums are multiplied by that
count: the same totals, without the fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import fiscal_lookback_start, in_batch_range, month_start, signed_amount, substr_from
from ledgerflow.sources.tables import rows_where

MONEY_TOTAL = "decimal(29,4)"
DEFAULT_AS_OF = "2025-01-02"

CHARGE_COLUMNS = ("ctcr_batch_prog_dt", "posting_date", "acnt_type", "charging_type", "reason_code",
                  "account_id", "tax_sync", "mbs_kgen_record_id", "product_code",
                  "product_issue_num", "cr_dr_type")


def _lines_with_elements(t: Mapping[str, DataFrame], condition: Column, as_of) -> DataFrame:
    """Journal lines of the look-back window that meet ``condition``, joined to the element they bill."""
    j = in_batch_range(rows_where(t, "journal", condition), fiscal_lookback_start(as_of)).select(
        "ctcr_batch_prog_dt", "posting_date", "account_id", "ar_entity_id", "activity_type",
        "logical_acnt", "acnt_type", "charging_type", "reason_code",
        signed_amount("activity_amt", "cr_dr_ind").alias("je_amt"))
    return with_elements(j, t["charge_elements"])


def with_elements(lines: DataFrame, elements: DataFrame) -> DataFrame:
    """Journal lines joined to the charge element they bill; lines without one are left out."""
    # An element's own columns replace the line's of the same name.
    own = ("product_code", "product_issue_num")
    j = lines.drop(*own)
    e = elements.select(
        F.col("account_id").alias("_e_account"), F.col("cr_dr_element_id").alias("_e_id"),
        "taxable_element_id", "mbs_kgen_record_id", "product_code", "product_issue_num",
        "cr_dr_type", "cr_dr_amt")
    return j.join(e, (F.col("account_id") == F.col("_e_account"))
                  & (F.col("ar_entity_id") == F.col("_e_id"))).drop("_e_account", "_e_id")


def _record_key(fallback: str) -> Column:
    """Characters 2-15 of the record id, or the fallback element id as text."""
    return F.coalesce(substr_from("mbs_kgen_record_id", 2, 14), F.col(fallback).cast("string"))


def _adjusted() -> Column:
    return (F.col("charging_type") == F.lit("ACC")) & F.col("reason_code").isin("SCRV", "SCSA")


def charge_sync() -> Column:
    """The key that a charge line shares with its taxes."""
    return F.when(_adjusted(), F.concat(F.col("account_id").cast("string"), F.lit("SCTX"))).otherwise(_record_key("ar_entity_id"))


def tax_sync() -> Column:
    """The key that a tax line shares with its charge."""
    return F.when(F.col("reason_code") == F.lit("SCTX"), F.concat(F.col("account_id").cast("string"), F.lit("SCTX"))) \
        .otherwise(_record_key("taxable_element_id"))


def charge_groups(t: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unbilled charge lines (CHGR, CHGW) summed per charge group."""
    lines = _lines_with_elements(
        t, (F.col("logical_acnt") == F.lit("UNBILLED")) & F.col("activity_type").isin("CHGR", "CHGW"), as_of)
    keyed = lines.select(
        "ctcr_batch_prog_dt", "posting_date", "acnt_type", "charging_type",
        F.when(_adjusted(), F.lit("SCADJ")).otherwise(F.col("reason_code")).alias("reason_code"),
        "account_id",
        charge_sync().alias("tax_sync"),
        "mbs_kgen_record_id", "product_code", "product_issue_num", "cr_dr_type",
        "cr_dr_amt", "je_amt")
    return keyed.groupBy(*CHARGE_COLUMNS).agg(
        F.sum("cr_dr_amt").alias("cr_dr_amt"), F.sum("je_amt").alias("je_amt"))


def tax_by_sync_key(t: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tax lines (TAX-LIAB) summed per (account, sync key, batch time).

    This equals summing the tax groups of the source's grain (batch time,
    posting date, account, charging type, record, product, issue, sync key)
    that a charge group matches, since the match uses only these three keys.
    """
    lines = _lines_with_elements(t, F.col("logical_acnt") == F.lit("TAX-LIAB"), as_of)
    return lines.groupBy(
        F.col("account_id").alias("_t_account"), tax_sync().alias("_t_sync"),
        F.col("ctcr_batch_prog_dt").alias("_t_batch"),
    ).agg(F.sum("cr_dr_amt").alias("tax_cr_dr_amt"), F.sum("je_amt").alias("tax_je_amt"))


def charge_tax_reconciliation(t: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each charge group with the tax billed against it, or ``tax_charged='N'``."""
    charges = charge_groups(t, as_of)
    taxes = tax_by_sync_key(t, as_of)
    joined = charges.join(
        taxes, (F.col("account_id") == F.col("_t_account")) & (F.col("tax_sync") == F.col("_t_sync"))
        & (F.col("ctcr_batch_prog_dt") == F.col("_t_batch")), "left")
    return joined.select(
        *CHARGE_COLUMNS,
        F.col("cr_dr_amt").cast(MONEY_TOTAL).alias("cr_dr_amt"),
        F.col("je_amt").cast(MONEY_TOTAL).alias("je_amt"),
        F.when(F.col("_t_account").isNull(), F.lit("N")).otherwise(F.lit("Y")).alias("tax_charged"),
        F.col("tax_cr_dr_amt").cast(MONEY_TOTAL).alias("tax_cr_dr_amt"),
        F.col("tax_je_amt").cast(MONEY_TOTAL).alias("tax_je_amt"),
    )


def untaxed_charges(t: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Charge groups in the window with no tax billed against them."""
    rec = charge_tax_reconciliation(t, as_of)
    return rec.filter(F.col("tax_charged") == F.lit("N")).select(
        "ctcr_batch_prog_dt", "posting_date", "acnt_type", "charging_type", "reason_code",
        "account_id", "mbs_kgen_record_id", "product_code", "product_issue_num", "cr_dr_type",
        "cr_dr_amt", "je_amt")


REPORT_KEYS = ("ctcr_batch_prog_dt", "posting_date", "acnt_type", "cust_city", "cust_state",
               "cust_zip", "udac_code", "product_code", "charging_type", "reason_code", "tax_charged")


def _unknown(col: str) -> Column:
    return F.coalesce(F.nullif(F.col(col), F.lit("")), F.lit("UNK"))


def charge_tax_report(t: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Charges and their tax by batch time, customer geography, product and charge attributes.

    Each reconciliation row meets its billing account (inner) and the current
    invoice lines of its record (left).  ``n`` matching invoice lines count the
    row ``n`` times, as the source report does.
    """
    rec = charge_tax_reconciliation(t, as_of)
    accounts = t["billing_accounts"].select(
        F.col("billing_account_id").alias("account_id"),
        _unknown("community_name").alias("cust_city"), _unknown("state_abbr").alias("cust_state"),
        _unknown("zip_five").alias("cust_zip"))
    invoices = t["invoice_lines"].filter(
        F.coalesce(F.col("last_version_ind"), F.lit("Y")) == F.lit("Y")
    ).groupBy(F.col("account_id").alias("_i_account"), F.col("mbs_kgen_record_id").alias("_i_record"),
              "udac_code").agg(F.count(F.lit(1)).alias("_copies"))
    rows = rec.join(accounts, "account_id").join(
        invoices, (F.col("account_id") == F.col("_i_account"))
        & (F.col("mbs_kgen_record_id") == F.col("_i_record")), "left")
    n = F.coalesce(F.col("_copies"), F.lit(1))
    agg = rows.groupBy(*REPORT_KEYS).agg(
        F.sum(F.col("cr_dr_amt") * n).alias("_charge"),
        F.sum(F.col("je_amt") * n).alias("_je"),
        F.sum(F.col("tax_cr_dr_amt") * n).alias("_tax"),
        F.sum(F.col("tax_je_amt") * n).alias("_tax_je"),
    )
    return agg.select(
        *REPORT_KEYS,
        F.col("_charge").cast(MONEY_TOTAL).alias("charge_amount"),
        (-F.col("_je")).cast(MONEY_TOTAL).alias("je_amount"),
        F.col("_tax").cast(MONEY_TOTAL).alias("charge_tax_amount"),
        (-F.col("_tax_je")).cast(MONEY_TOTAL).alias("je_tax_amount"),
    )


def tax_by_state_month(t: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Charged amount, tax and effective tax rate per customer state and batch month."""
    report = charge_tax_report(t, as_of)
    agg = report.groupBy("cust_state", month_start("ctcr_batch_prog_dt").alias("batch_month")).agg(
        F.sum("charge_amount").alias("_charge"),
        F.sum(F.coalesce(F.col("charge_tax_amount"), F.lit(0))).alias("_tax"),
        F.sum(F.when(F.col("tax_charged") == F.lit("Y"), 1).otherwise(0)).cast("bigint").alias("taxed_rows"),
        F.count(F.lit(1)).alias("rows"),
    )
    rate = F.when(F.col("_charge") == 0, F.lit(None).cast("double")) \
        .otherwise(F.col("_tax").cast("double") / F.col("_charge").cast("double"))
    return agg.select(
        "cust_state", "batch_month",
        F.col("_charge").cast(MONEY_TOTAL).alias("charge_amount"),
        F.col("_tax").cast(MONEY_TOTAL).alias("charge_tax_amount"),
        "taxed_rows", "rows", rate.alias("tax_rate"))
