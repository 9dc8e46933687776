-- Release entries booked in a period after the month their schedule line was posted.
WITH e AS (
  SELECT * FROM subledger_entries
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(je_rowdeleted)) = 'N' AND upper(rtrim(detail_rowdeleted)) = 'N'
    AND sxforecastdetid IS NOT NULL
)
SELECT e.sxid, e.sxforecastdetid, CAST(date_trunc('month', s.sxactualdate) AS DATE) AS actual_month, e.period_code,
  CAST(date_diff('month', CAST(date_trunc('month', s.sxactualdate) AS DATE), CAST(date_trunc('month', e.period_startdate) AS DATE)) AS INTEGER) AS months_late
FROM e JOIN schedule_lines s ON s.sxid = e.sxforecastdetid
WHERE CAST(e.period_startdate AS DATE) > CAST(date_trunc('month', s.sxactualdate) AS DATE)
