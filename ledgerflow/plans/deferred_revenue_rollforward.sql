-- Deferred-revenue roll-forward per book, account string and fiscal period.
WITH e AS (
  SELECT upper(rtrim(book_code)) AS book_code, sxacctstr, period_code, upper(rtrim(sxtype)) AS side,
    sxforecastdetid, sxtransactionalamt AS amt
  FROM subledger_entries
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(je_rowdeleted)) = 'N' AND upper(rtrim(detail_rowdeleted)) = 'N'
    AND upper(rtrim(acct_type_code)) = 'DR'
),
g AS (
  SELECT book_code, sxacctstr, period_code,
    sum(CASE WHEN side = 'D' THEN amt WHEN side = 'C' THEN -amt ELSE 0 END) AS movement,
    sum(CASE WHEN side = 'C' AND sxforecastdetid IS NULL THEN amt ELSE 0 END) AS billed,
    sum(CASE WHEN side = 'D' AND sxforecastdetid IS NOT NULL THEN amt ELSE 0 END) AS released
  FROM e GROUP BY 1, 2, 3
),
c AS (
  SELECT a.book_code, a.sxacctstr, a.period_code, sum(b.movement) AS closing
  FROM g a JOIN g b ON a.book_code = b.book_code AND a.sxacctstr = b.sxacctstr AND b.period_code <= a.period_code
  GROUP BY 1, 2, 3
)
SELECT g.book_code, g.sxacctstr, g.period_code,
  CAST(c.closing - g.movement AS DECIMAL(29, 4)) AS opening, CAST(g.billed AS DECIMAL(29, 4)) AS billed,
  CAST(g.released AS DECIMAL(29, 4)) AS released,
  CAST(g.movement - g.released + g.billed AS DECIMAL(29, 4)) AS other,
  CAST(g.movement AS DECIMAL(29, 4)) AS movement, CAST(c.closing AS DECIMAL(29, 4)) AS closing
FROM g JOIN c USING (book_code, sxacctstr, period_code)
