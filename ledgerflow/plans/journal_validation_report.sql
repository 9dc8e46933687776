-- Rows failing each of nine journal data-quality checks.
WITH j AS (SELECT DISTINCT ON (journal_id) * FROM journal),
a AS (SELECT DISTINCT billing_account_id FROM billing_accounts),
f AS (
  SELECT j.*, a.billing_account_id IS NULL AS unknown,
    (trim(COALESCE(activity_type, 'x')) = '' OR trim(COALESCE(activity_sub_type, 'x')) = ''
     OR trim(COALESCE(product_code, 'x')) = '' OR trim(COALESCE(logical_acnt, 'x')) = ''
     OR trim(COALESCE(acnt_type, 'x')) = '' OR trim(COALESCE(acnt_sub_type, 'x')) = ''
     OR trim(COALESCE(charging_type, 'x')) = '' OR trim(COALESCE(payment_method, 'x')) = ''
     OR trim(COALESCE(reason_code, 'x')) = '' OR trim(COALESCE(deposit_bank, 'x')) = ''
     OR trim(COALESCE(business_entity, 'x')) = '' OR trim(COALESCE(section_category, 'x')) = ''
     OR trim(COALESCE(product_type, 'x')) = '' OR trim(COALESCE(channel_code, 'x')) = ''
     OR trim(COALESCE(cr_dr_ind, 'x')) = '') AS blank
  FROM j LEFT JOIN a ON j.account_id = a.billing_account_id
)
SELECT 'missing_required' AS check_name, CAST(count(*) FILTER (WHERE journal_id IS NULL OR account_id IS NULL
  OR ctcr_batch_prog_dt IS NULL OR logical_acnt IS NULL OR activity_amt IS NULL) AS BIGINT) AS failing_rows FROM f
UNION ALL SELECT 'repeated_rows', CAST((SELECT count(*) FROM journal) - (SELECT count(DISTINCT journal_id) FROM journal) AS BIGINT)
UNION ALL SELECT 'odd_cr_dr_ind', CAST(count(*) FILTER (WHERE cr_dr_ind IS NULL OR cr_dr_ind NOT IN ('DR', 'CR')) AS BIGINT) FROM f
UNION ALL SELECT 'zero_amount', CAST(count(*) FILTER (WHERE activity_amt = 0) AS BIGINT) FROM f
UNION ALL SELECT 'negative_amount', CAST(count(*) FILTER (WHERE activity_amt < 0) AS BIGINT) FROM f
UNION ALL SELECT 'unknown_account', CAST(count(*) FILTER (WHERE unknown) AS BIGINT) FROM f
UNION ALL SELECT 'late_posting', CAST(count(*) FILTER (WHERE posting_date > ctcr_batch_prog_dt + INTERVAL 30 DAY) AS BIGINT) FROM f
UNION ALL SELECT 'missing_posting_date', CAST(count(*) FILTER (WHERE posting_date IS NULL) AS BIGINT) FROM f
UNION ALL SELECT 'blank_text', CAST(count(*) FILTER (WHERE blank) AS BIGINT) FROM f
