-- Per live revenue item: original amount against scheduled, posted, pending and released revenue.
WITH ri AS (SELECT * FROM revenue_items WHERE upper(rtrim(sxrowdeleted)) = 'N'),
s AS (
  SELECT sxrevenueitemid, sum(sxtrxamount) AS scheduled,
    sum(CASE WHEN sxactualdate IS NOT NULL THEN sxtrxamount ELSE 0 END) AS posted
  FROM schedule_lines
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(forecast_rowdeleted)) = 'N' AND upper(rtrim(forecast_status)) = 'A'
  GROUP BY 1
),
r AS (
  SELECT sxrevitemid, sum(sxtransactionalamt) AS released FROM subledger_entries
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(je_rowdeleted)) = 'N' AND upper(rtrim(detail_rowdeleted)) = 'N'
    AND upper(rtrim(acct_type_code)) = 'SALES' AND upper(rtrim(sxtype)) = 'C'
  GROUP BY 1
)
SELECT ri.sxid, ri.book_code, ri.sxtrxoriginalamount,
  CAST(COALESCE(s.scheduled, 0) AS DECIMAL(29, 4)) AS scheduled,
  CAST(COALESCE(s.posted, 0) AS DECIMAL(29, 4)) AS posted,
  CAST(COALESCE(s.scheduled, 0) - COALESCE(s.posted, 0) AS DECIMAL(29, 4)) AS pending,
  CAST(COALESCE(r.released, 0) AS DECIMAL(29, 4)) AS released,
  CAST(ri.sxtrxoriginalamount - COALESCE(s.scheduled, 0) AS DECIMAL(29, 4)) AS gap
FROM ri LEFT JOIN s ON s.sxrevenueitemid = ri.sxid LEFT JOIN r ON r.sxrevitemid = ri.sxid
