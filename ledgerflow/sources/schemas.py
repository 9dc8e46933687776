"""Declared schemas of the finance tables.

Jobs read with these schemas instead of inferring them, so a file written with a
drifting type fails at the boundary rather than deep inside a report.  Money is
``decimal(19,4)``, times are ``timestamp_ntz`` (no zone), codes are strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
PCT = DecimalType(9, 4)
TS = TimestampNTZType()
S = StringType()
L = LongType()
I = IntegerType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


JOURNAL = _schema(
    ("journal_id", L), ("trans_id", L), ("account_id", L), ("ar_entity_id", L),
    ("ctcr_batch_prog_dt", TS), ("posting_date", TS), ("activity_type", S),
    ("activity_sub_type", S), ("product_code", S), ("prod_issue_num", I),
    ("logical_acnt", S), ("acnt_type", S), ("acnt_sub_type", S), ("charging_type", S),
    ("payment_method", S), ("reason_code", S), ("deposit_bank", S), ("business_entity", S),
    ("section_category", S), ("product_type", S), ("channel_code", S), ("cr_dr_ind", S),
    ("activity_amt", MONEY),
)

GL_RULES = _schema(
    ("logical_account", S), ("acnt_type", S), ("acnt_sub_type", S), ("charging_type", S),
    ("payment_method", S), ("reason_code", S), ("deposit_bank_code", S),
    ("business_entity", S), ("section_category", S), ("product_type", S),
    ("channel_code", S), ("gl_physical_acnt", S), ("effective_to_date", TS),
)

GL_PRIORITIES = _schema(
    ("gl_logical_acnt", S), ("account_type_prty", I), ("acnt_sub_type_prty", I),
    ("charging_type_prty", I), ("pmt_method_prty", I), ("reason_code_prty", I),
    ("deposit_bank_prty", I), ("business_ent_prty", I), ("sec_category_prty", I),
    ("product_type_prty", I), ("channel_code_prty", I), ("effective_to_date", TS),
)

CHARGE_ELEMENTS = _schema(
    ("cr_dr_element_id", L), ("account_id", L), ("taxable_element_id", L),
    ("mbs_kgen_record_id", S), ("product_code", S), ("product_issue_num", I),
    ("cr_dr_type", S), ("cr_dr_amt", MONEY),
)

BILLING_ACCOUNTS = _schema(
    ("billing_account_id", L), ("account_sub_type", S), ("billing_addr_id", L),
    ("zip_five", S), ("community_id", L), ("community_name", S), ("state_abbr", S),
)

INVOICE_LINES = _schema(
    ("file_seq_num", L), ("version_num", I), ("file_status", S), ("file_created_dt", TS),
    ("mbs_invoice_id", S), ("account_id", L), ("mbs_kgen_record_id", S),
    ("last_version_ind", S), ("record_status", S), ("mbs_record_id", S),
    ("related_entity_id", S), ("record_type", S), ("udac_code", S), ("line_amt", MONEY),
    ("product_code", S), ("product_issue_num", I), ("adj_reason_code", S),
    ("sv_item_id", S), ("sv_order_id", S), ("cr_dr_type", S), ("product_type", S),
    ("start_date", TS), ("end_date", TS), ("mbs_invoice_date", TS),
)

OBLIGATIONS = _schema(
    ("id", L), ("order_code", S), ("pob_code", S), ("cust_code", S),
    ("pob_billingaccount", S), ("pob_productcode", S), ("pob_dirissuenumber", I),
    ("pob_svorderid", S), ("pob_svitemid", S), ("pob_udac", S),
    ("pob_transactiondate", S), ("pob_transactionamount", MONEY),
    ("pob_revenuestart", S), ("pob_revenueend", S), ("pob_producttype", S),
    ("pob_alloc_map", S), ("pob_source", S), ("txn_status_code", S), ("is_coupon", S),
    ("status", S), ("created_date", TS), ("signature_date", TS), ("pob_sspoverride", S),
    ("grouping_date", TS), ("serial_id", L), ("exclude_n", S), ("kgen", S),
    ("kgen_reason", S),
)

SALES_TXNS = _schema(
    ("id", L), ("source_system", S), ("order_id", S), ("sv_item_id", S),
    ("product_code", S), ("product_issue_num", I), ("udac", S), ("serial_id", L),
    ("status", S), ("transaction_type", S), ("is_coupon", S), ("status_name", S),
    ("ctcr_batch_prog_id", S), ("autorenew_ind", S), ("autorenew", S),
    ("transaction_amount", MONEY), ("contract_term", I), ("created_date", TS),
)

REVENUE_ITEMS = _schema(
    ("sxid", L), ("sxbookid", L), ("book_code", S), ("sxproductid", L),
    ("product_code", S), ("sxcode", S), ("sxsource", S), ("sxstatus", S),
    ("sxcreatedate", TS), ("sxtrxdate", TS), ("extractdate", TS), ("billingaccount", S),
    ("svitemid", S), ("svorderid", S), ("chargetype", S), ("udac", S), ("printcode", S),
    ("directoryissuenumber", I), ("sxtermindays", DecimalType(9, 2)), ("producttype", S),
    ("accounttype", S), ("accountsubtype", S), ("sxtrxoriginalamount", MONEY),
    ("sxsspunitamount", MONEY), ("mbsdeptcode", S), ("mbsinvoiceid", S),
    ("reasoncode", S), ("alloc_map", S), ("order_group_id", L), ("order_group_code", S),
    ("order_group_status", S), ("order_group_rowdeleted", S),
    ("customer_group_code", S), ("sxrowdeleted", S),
)

SCHEDULE_LINES = _schema(
    ("sxid", L), ("sxrevforecastid", L), ("sxrevenueitemid", L), ("forecast_status", S),
    ("forecast_startdate", TS), ("forecast_enddate", TS), ("forecast_rowdeleted", S),
    ("sxrecognitiondate", TS), ("sxactualdate", TS), ("sxtrxamount", MONEY),
    ("sxstatus", S), ("sxjeentryid", L), ("sxjeentrycode", S), ("sxjeperiodcode", S),
    ("sxrowdeleted", S),
)

SUBLEDGER_ENTRIES = _schema(
    ("sxid", L), ("sxrevitemid", L), ("sxjournalentryid", L), ("je_code", S),
    ("je_date", TS), ("je_createdate", TS), ("je_rowdeleted", S),
    ("sxjournaldetailid", L), ("acct_type_code", S), ("detail_rowdeleted", S),
    ("sxforecastdetid", L), ("sxbookid", L), ("book_code", S), ("sxacctstr", S),
    ("sxtype", S), ("sxtransactionalamt", MONEY), ("sxfunctionalamt", MONEY),
    ("period_id", L), ("period_code", S), ("period_fiscal_year", I), ("period_month", I),
    ("period_startdate", TS), ("period_enddate", TS), ("sxrowdeleted", S),
)

ALLOCATION_LINES = _schema(
    ("sxbundleid", L), ("sxallocdate", TS), ("sxallocoption", S), ("bundle_status", S),
    ("bundle_rowdeleted", S), ("order_group_id", L), ("order_group_code", S),
    ("sxrevitemid", L), ("sxstatus", S), ("sxexcluded", S), ("sxorigamount", MONEY),
    ("sxremainingpct", PCT), ("sxtermindays", I), ("sxfmv", MONEY),
    ("sxallocamount", MONEY), ("sxtrxamount", MONEY), ("sxrowdeleted", S),
)

CUSTOMER_ITEMS = _schema(
    ("id", L), ("collection_code", S), ("pob_productcode", S), ("pob_dirissuenumber", I),
    ("pob_udac", S), ("directory_tier", S), ("pob_producttype", S), ("ssp_use_flg", I),
)

TIER_PRICES = _schema(
    ("price_id", L), ("udac", S), ("directory_number", S), ("dir_issue", I),
    ("directory_tier", S), ("list_price", MONEY), ("isdeleted", I),
)

PRODUCT_SCHEDULES = _schema(
    ("schedule_id", L), ("directory_code", S), ("directory_issue_num", I),
    ("directory_tier", S), ("isdeleted", I),
)

SCHEMAS: dict[str, StructType] = {
    "journal": JOURNAL,
    "gl_rules": GL_RULES,
    "gl_priorities": GL_PRIORITIES,
    "charge_elements": CHARGE_ELEMENTS,
    "billing_accounts": BILLING_ACCOUNTS,
    "invoice_lines": INVOICE_LINES,
    "obligations": OBLIGATIONS,
    "sales_txns": SALES_TXNS,
    "revenue_items": REVENUE_ITEMS,
    "schedule_lines": SCHEDULE_LINES,
    "subledger_entries": SUBLEDGER_ENTRIES,
    "allocation_lines": ALLOCATION_LINES,
    "customer_items": CUSTOMER_ITEMS,
    "tier_prices": TIER_PRICES,
    "product_schedules": PRODUCT_SCHEDULES,
}

# Status, source, type, flag and soft-delete code columns of the subledger
# tables.  The source database compares them case-insensitively and ignores
# trailing blanks, so they are upper-cased and right-trimmed on load.
SUBLEDGER_CODES: dict[str, tuple[str, ...]] = {
    "revenue_items": ("sxsource", "sxstatus", "order_group_status",
                      "order_group_rowdeleted", "sxrowdeleted"),
    "schedule_lines": ("forecast_status", "forecast_rowdeleted", "sxstatus",
                       "sxrowdeleted"),
    "subledger_entries": ("je_rowdeleted", "acct_type_code", "detail_rowdeleted",
                          "book_code", "sxtype", "sxrowdeleted"),
    "allocation_lines": ("bundle_status", "bundle_rowdeleted", "sxstatus",
                         "sxexcluded", "sxrowdeleted"),
}
