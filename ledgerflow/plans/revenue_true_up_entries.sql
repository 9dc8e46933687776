WITH due AS (
  SELECT sxrevenueitemid AS item, sum(sxtrxamount) AS amount FROM schedule_lines
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(forecast_rowdeleted)) = 'N' AND upper(rtrim(forecast_status)) = 'A'
    AND sxrecognitiondate < DATE '2025-03-01'
  GROUP BY ALL
), recognised AS (
  SELECT sxrevitemid AS item, sum(CASE upper(rtrim(sxtype)) WHEN 'C' THEN sxtransactionalamt WHEN 'D' THEN -sxtransactionalamt ELSE 0 END) AS amount
  FROM subledger_entries
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(je_rowdeleted)) = 'N' AND upper(rtrim(detail_rowdeleted)) = 'N'
    AND upper(rtrim(book_code)) = 'STD' AND upper(rtrim(acct_type_code)) = 'SALES' AND period_enddate < DATE '2025-03-01'
  GROUP BY ALL
), short AS (
  SELECT i.sxid, coalesce(d.amount, 0) - coalesce(r.amount, 0) AS amount
  FROM revenue_items i LEFT JOIN due d ON d.item = i.sxid LEFT JOIN recognised r ON r.item = i.sxid
  WHERE upper(rtrim(i.sxrowdeleted)) = 'N' AND upper(rtrim(i.sxstatus)) = 'A' AND upper(rtrim(i.book_code)) = 'STD'
)
SELECT sxid AS sxrevitemid, account AS acct_type_code, CASE WHEN (amount > 0) = (account = 'SALES') THEN 'C' ELSE 'D' END AS sxtype,
  abs(amount)::DECIMAL(29, 4) AS amount
FROM short, (VALUES ('SALES'), ('DR')) a(account) WHERE amount <> 0
