-- Subledger journal entries whose live debits and credits differ or that hold other sides.
WITH e AS (
  SELECT * FROM subledger_entries
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(je_rowdeleted)) = 'N' AND upper(rtrim(detail_rowdeleted)) = 'N'
),
g AS (
  SELECT sxjournalentryid, min(je_code) AS je_code, min(upper(rtrim(book_code))) AS book_code,
    sum(CASE WHEN upper(rtrim(sxtype)) = 'D' THEN sxtransactionalamt ELSE 0 END) AS debits,
    sum(CASE WHEN upper(rtrim(sxtype)) = 'C' THEN sxtransactionalamt ELSE 0 END) AS credits,
    count(*) FILTER (WHERE upper(rtrim(sxtype)) NOT IN ('D', 'C')) AS other_rows
  FROM e GROUP BY 1
)
SELECT sxjournalentryid, je_code, book_code, CAST(debits AS DECIMAL(29, 4)) AS debits,
  CAST(credits AS DECIMAL(29, 4)) AS credits, CAST(debits - credits AS DECIMAL(29, 4)) AS difference,
  CAST(other_rows AS BIGINT) AS other_rows
FROM g WHERE debits <> credits OR other_rows > 0
