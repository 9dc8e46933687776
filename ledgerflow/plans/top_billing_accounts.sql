-- The twenty accounts with the most distinct journal lines.
WITH j AS (SELECT DISTINCT ON (journal_id) * FROM journal),
a AS (
  SELECT account_id, count(*) AS lines,
    CAST(sum(CASE WHEN cr_dr_ind = 'DR' THEN activity_amt ELSE -activity_amt END) AS DECIMAL(29, 4)) AS net_amount
  FROM j GROUP BY account_id
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, account_id) AS INTEGER) AS rank, account_id, lines, net_amount,
  lines / (SELECT count(*) FROM j)::DOUBLE AS share
FROM a ORDER BY lines DESC, account_id LIMIT 20
