WITH lines AS (
  SELECT DISTINCT journal_id, nullif(logical_acnt, '') AS logical_acnt, ctcr_batch_prog_dt::DATE AS batch_day,
    coalesce(posting_date, ctcr_batch_prog_dt)::DATE AS known_day, CASE WHEN cr_dr_ind = 'DR' THEN activity_amt ELSE -activity_amt END AS amount
  FROM journal
), months AS (
  SELECT a.logical_acnt, b.m::DATE AS balance_month, c.m::DATE AS close_month
  FROM (SELECT DISTINCT logical_acnt FROM lines) a, generate_series(DATE '2023-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) b(m),
    generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) c(m)
  WHERE c.m >= b.m
), sums AS (
  SELECT logical_acnt, date_trunc('month', batch_day) AS batch_month, date_trunc('month', known_day) AS known_month, sum(amount) AS amount
  FROM lines GROUP BY ALL
), balances AS (
  SELECT m.*, coalesce(sum(s.amount), 0)::DECIMAL(29, 4) AS balance
  FROM months m LEFT JOIN sums s ON s.logical_acnt = m.logical_acnt AND s.batch_month <= m.balance_month AND s.known_month <= m.close_month
  GROUP BY ALL
)
SELECT b.*, (b.balance - p.balance)::DECIMAL(29, 4) AS restated
FROM balances b LEFT JOIN balances p ON p.logical_acnt = b.logical_acnt AND p.balance_month = b.balance_month
  AND p.close_month = b.close_month - INTERVAL 1 MONTH
