-- Month-end position of every order group for each month from 2023-01 to 2025-06.
WITH months AS (
  SELECT CAST(m AS DATE) AS as_of_month, year(m) * 12 + month(m) AS idx
  FROM range(DATE '2023-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) t(m)
),
e AS (
  SELECT *, period_fiscal_year * 12 + period_month AS pidx FROM subledger_entries
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(je_rowdeleted)) = 'N' AND sxbookid = 5
    AND sxacctstr IN ('RV210-24610-4100-888888-00000-000000000000000', 'RV210-24655-4100-000000-00000-000000000000000')
),
ri AS (
  SELECT sxid,
    CASE WHEN length(rtrim(order_group_code)) > 4 THEN left(rtrim(order_group_code), length(rtrim(order_group_code)) - 4) ELSE '' END AS order_group
  FROM revenue_items
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(order_group_rowdeleted)) = 'N'
    AND upper(rtrim(order_group_status)) = 'A'
),
g AS (
  SELECT months.as_of_month, ri.order_group, max(e.period_code) AS thru_date,
    sum(CASE WHEN upper(rtrim(e.sxtype)) = 'D' THEN e.sxtransactionalamt
             WHEN upper(rtrim(e.sxtype)) = 'C' THEN -e.sxtransactionalamt END) AS amount
  FROM months JOIN e ON e.pidx <= months.idx JOIN ri ON e.sxrevitemid = ri.sxid
  GROUP BY months.as_of_month, ri.order_group
)
SELECT as_of_month, order_group, thru_date, CASE WHEN amount < 0 THEN 'Liability' ELSE 'Asset' END AS asslia_flg,
  CAST(amount AS DECIMAL(29, 4)) AS amount
FROM g WHERE amount <> 0
