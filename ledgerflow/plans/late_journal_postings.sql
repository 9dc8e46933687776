-- Journal lines posted more than 30 days after their batch run, one per journal_id.
SELECT DISTINCT ON (journal_id) journal_id, account_id, NULLIF(logical_acnt, '') AS logical_acnt,
  ctcr_batch_prog_dt, posting_date,
  CAST(floor(epoch_us(posting_date) / 86400000000.0 - epoch_us(ctcr_batch_prog_dt) / 86400000000.0) AS INTEGER) AS days_late
FROM journal WHERE posting_date > ctcr_batch_prog_dt + INTERVAL 30 DAY
