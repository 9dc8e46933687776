-- Final result of the journal totals stream: signed totals per batch day and logical account.
WITH j AS (SELECT DISTINCT ON (journal_id) * FROM journal)
SELECT CAST(ctcr_batch_prog_dt AS DATE) AS batch_day, NULLIF(logical_acnt, '') AS logical_acnt,
  CAST(sum(CASE WHEN cr_dr_ind = 'DR' THEN activity_amt ELSE -activity_amt END) AS DECIMAL(29, 4)) AS net_amount,
  count(*) AS lines
FROM j GROUP BY 1, 2
