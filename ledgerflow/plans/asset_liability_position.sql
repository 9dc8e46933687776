-- Cumulative contract balance per order group through July 2024, book 5, two position accounts.
WITH e AS (
  SELECT * FROM subledger_entries
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(je_rowdeleted)) = 'N' AND sxbookid = 5
    AND sxacctstr IN ('RV210-24610-4100-888888-00000-000000000000000', 'RV210-24655-4100-000000-00000-000000000000000')
    AND period_fiscal_year * 12 + period_month <= 2024 * 12 + 7
),
ri AS (
  SELECT sxid,
    CASE WHEN length(rtrim(order_group_code)) > 4 THEN left(rtrim(order_group_code), length(rtrim(order_group_code)) - 4) ELSE '' END AS order_group
  FROM revenue_items
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(order_group_rowdeleted)) = 'N'
    AND upper(rtrim(order_group_status)) = 'A'
),
g AS (
  SELECT ri.order_group, max(e.period_code) AS thru_date,
    sum(CASE WHEN upper(rtrim(e.sxtype)) = 'D' THEN e.sxtransactionalamt
             WHEN upper(rtrim(e.sxtype)) = 'C' THEN -e.sxtransactionalamt END) AS amount
  FROM e JOIN ri ON e.sxrevitemid = ri.sxid GROUP BY ri.order_group
)
SELECT thru_date, order_group, CASE WHEN amount < 0 THEN 'Liability' ELSE 'Asset' END AS asslia_flg,
  CAST(amount AS DECIMAL(29, 4)) AS amount
FROM g WHERE amount <> 0
