-- Signed activity per billing account, logical account and batch month; one row per journal_id.
WITH j AS (
  SELECT DISTINCT ON (journal_id) journal_id, account_id, NULLIF(logical_acnt, '') AS logical_acnt,
    ctcr_batch_prog_dt, NULLIF(cr_dr_ind, '') AS cr_dr_ind, activity_amt
  FROM journal
)
SELECT account_id, logical_acnt, CAST(date_trunc('month', ctcr_batch_prog_dt) AS DATE) AS batch_month,
  CAST(sum(CASE WHEN cr_dr_ind = 'DR' THEN activity_amt ELSE -activity_amt END) AS DECIMAL(29, 4)) AS net_amount,
  CAST(sum(CASE WHEN cr_dr_ind = 'DR' THEN activity_amt ELSE 0 END) AS DECIMAL(29, 4)) AS debit_amount,
  CAST(sum(CASE WHEN cr_dr_ind = 'DR' THEN 0 ELSE activity_amt END) AS DECIMAL(29, 4)) AS credit_amount,
  count(*) AS lines
FROM j GROUP BY 1, 2, 3
