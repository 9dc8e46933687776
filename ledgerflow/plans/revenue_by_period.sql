-- Signed functional revenue of book STD in October 2024 per JE, GL account and item code.
WITH e AS (
  SELECT * FROM subledger_entries
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(je_rowdeleted)) = 'N' AND upper(rtrim(detail_rowdeleted)) = 'N'
    AND upper(rtrim(book_code)) = 'STD' AND upper(rtrim(acct_type_code)) = 'SALES'
    AND year(je_date) = 2024 AND month(je_date) = 10
),
ri AS (SELECT * FROM revenue_items WHERE upper(rtrim(sxrowdeleted)) = 'N')
SELECT e.je_code, e.sxjournalentryid AS journal_entry_id, strftime(e.je_date, '%Y%m%d') AS je_date,
  left(e.sxacctstr, 5) AS business_unit, substring(e.sxacctstr, 7, 5) AS gl_account,
  upper(rtrim(e.book_code)) AS book, COALESCE(ri.udac, '') AS udac, upper(rtrim(ri.sxstatus)) AS item_status,
  CAST(sum(CASE WHEN upper(rtrim(e.sxtype)) = 'D' THEN e.sxfunctionalamt ELSE -e.sxfunctionalamt END) AS DECIMAL(29, 4)) AS func_amount
FROM e JOIN ri ON e.sxrevitemid = ri.sxid
GROUP BY e.je_code, strftime(e.je_date, '%Y%m%d'), substring(e.sxacctstr, 7, 5), upper(rtrim(e.book_code)),
  upper(rtrim(ri.sxsource)), e.sxjournalentryid, left(e.sxacctstr, 5), upper(rtrim(e.acct_type_code)),
  ri.product_code, COALESCE(ri.udac, ''), upper(rtrim(ri.sxstatus))
ORDER BY 1, 2, 3, 4, 5
