-- Accounts posted to by the journal but missing from the account master.
WITH j AS (SELECT DISTINCT ON (journal_id) * FROM journal)
SELECT account_id, count(*) AS lines,
  CAST(sum(CASE WHEN cr_dr_ind = 'DR' THEN activity_amt ELSE -activity_amt END) AS DECIMAL(29, 4)) AS net_amount,
  min(ctcr_batch_prog_dt) AS first_batch, max(ctcr_batch_prog_dt) AS last_batch
FROM j WHERE account_id NOT IN (SELECT billing_account_id FROM billing_accounts WHERE billing_account_id IS NOT NULL)
GROUP BY account_id
