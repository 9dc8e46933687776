-- Good journal rows, blank text as NULL, one per journal_id, with batch month.
WITH j AS (
  SELECT journal_id,
  trans_id,
  account_id,
  ar_entity_id,
  ctcr_batch_prog_dt,
  posting_date,
  NULLIF(activity_type, '') AS activity_type,
  NULLIF(activity_sub_type, '') AS activity_sub_type,
  NULLIF(product_code, '') AS product_code,
  prod_issue_num,
  NULLIF(logical_acnt, '') AS logical_acnt,
  NULLIF(acnt_type, '') AS acnt_type,
  NULLIF(acnt_sub_type, '') AS acnt_sub_type,
  NULLIF(charging_type, '') AS charging_type,
  NULLIF(payment_method, '') AS payment_method,
  NULLIF(reason_code, '') AS reason_code,
  NULLIF(deposit_bank, '') AS deposit_bank,
  NULLIF(business_entity, '') AS business_entity,
  NULLIF(section_category, '') AS section_category,
  NULLIF(product_type, '') AS product_type,
  NULLIF(channel_code, '') AS channel_code,
  NULLIF(cr_dr_ind, '') AS cr_dr_ind,
  activity_amt
  FROM journal
)
SELECT DISTINCT ON (journal_id) *, CAST(date_trunc('month', ctcr_batch_prog_dt) AS DATE) AS batch_month
FROM j
WHERE journal_id IS NOT NULL AND account_id IS NOT NULL AND ctcr_batch_prog_dt IS NOT NULL
  AND logical_acnt IS NOT NULL AND activity_amt IS NOT NULL
