-- Pending scheduled revenue of book ASC606_ME by recognition month and nine other keys.
WITH ri AS (
  SELECT sxid, book_code, alloc_map, producttype, udac, upper(rtrim(sxsource)) AS sxsource
  FROM revenue_items
  WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(sxstatus)) = 'A' AND book_code = 'ASC606_ME'
),
sl AS (
  SELECT * FROM schedule_lines
  WHERE upper(rtrim(forecast_status)) = 'A' AND upper(rtrim(forecast_rowdeleted)) = 'N'
    AND upper(rtrim(sxstatus)) = 'P' AND upper(rtrim(sxrowdeleted)) = 'N'
)
SELECT CAST(sum(sl.sxtrxamount) AS DECIMAL(29, 4)) AS amount,
  strftime(sl.sxrecognitiondate, '%Y%m') AS accounting_period,
  ri.book_code AS accounting_book, ri.alloc_map AS pob_alloc_mapping, ri.producttype, ri.udac,
  '' AS schedule_status, COALESCE(sl.sxjeentrycode, '') AS journal_batch_id,
  COALESCE(ri.sxsource, '') AS source_system, CAST(COALESCE(sl.sxjeentryid, 0) AS BIGINT) AS posted_batch_id,
  COALESCE(sl.sxjeperiodcode, '') AS posted_period_code
FROM sl JOIN ri ON sl.sxrevenueitemid = ri.sxid
GROUP BY strftime(sl.sxrecognitiondate, '%Y%m'), ri.book_code, ri.alloc_map, ri.producttype, ri.udac,
  ri.sxsource, sl.sxjeentrycode, sl.sxjeentryid, sl.sxjeperiodcode
