-- Pending scheduled revenue per accounting book and recognition month.
WITH ri AS (
  SELECT sxid, book_code FROM revenue_items
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(sxstatus)) = 'A'
),
sl AS (
  SELECT * FROM schedule_lines
  WHERE upper(rtrim(forecast_status)) = 'A' AND upper(rtrim(forecast_rowdeleted)) = 'N'
    AND upper(rtrim(sxstatus)) = 'P' AND upper(rtrim(sxrowdeleted)) = 'N'
)
SELECT ri.book_code, CAST(date_trunc('month', sl.sxrecognitiondate) AS DATE) AS recognition_month,
  CAST(sum(sl.sxtrxamount) AS DECIMAL(29, 4)) AS amount, count(*) AS lines
FROM sl JOIN ri ON sl.sxrevenueitemid = ri.sxid GROUP BY 1, 2
