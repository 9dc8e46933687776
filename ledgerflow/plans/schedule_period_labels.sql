-- Each live schedule line labelled forecast (F), recognised (R) or catch-up (C) with its month.
WITH je AS (
  SELECT sxjournalentryid, min(je_date) AS je_date FROM subledger_entries
  WHERE upper(rtrim(je_rowdeleted)) = 'N' GROUP BY 1
),
s AS (
  SELECT s.*, je.je_date,
    strftime(s.sxrecognitiondate, '%Y%m') AS rec_ym,
    COALESCE(strftime(je.je_date, '%Y%m'), '0') AS je_ym
  FROM schedule_lines s LEFT JOIN je ON je.sxjournalentryid = s.sxjeentryid
  WHERE upper(rtrim(s.sxrowdeleted)) = 'N'
)
SELECT sxid, sxrevenueitemid,
  CASE WHEN sxactualdate IS NULL THEN rec_ym || '-F'
       WHEN rec_ym >= je_ym THEN je_ym || '-R' ELSE je_ym || '-C' END AS label,
  CAST(je_date AS DATE) AS je_day
FROM s
