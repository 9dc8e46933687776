-- Schedule lines of every order's items attributed to each allocation period, as of 2025-06-30.
WITH b AS (
  SELECT DISTINCT order_group_code, sxbundleid, CAST(sxallocdate AS DATE) AS alloc_day, sxallocoption
  FROM allocation_lines
  WHERE upper(rtrim(sxstatus)) = 'A' AND upper(rtrim(bundle_status)) = 'A'
    AND upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(bundle_rowdeleted)) = 'N'
),
s AS (
  SELECT order_group_code, sxbundleid, alloc_day AS alloc_begin,
    COALESCE(CAST(lead(alloc_day) OVER (PARTITION BY order_group_code
                                        ORDER BY sxbundleid, alloc_day, sxallocoption NULLS FIRST) - INTERVAL 1 DAY AS DATE),
             DATE '2025-06-30') AS alloc_end,
    sxallocoption
  FROM b
),
iv AS (SELECT * FROM s WHERE alloc_begin < alloc_end),
je AS (
  SELECT sxjournalentryid, min(je_date) AS je_date FROM subledger_entries
  WHERE upper(rtrim(je_rowdeleted)) = 'N' GROUP BY 1
),
sl AS (
  SELECT s.*, je.je_date,
    strftime(s.sxrecognitiondate, '%Y%m') AS rec_ym, COALESCE(strftime(je.je_date, '%Y%m'), '0') AS je_ym,
    strftime(s.sxrecognitiondate, '%Y%m%d') AS rec_day, COALESCE(strftime(je.je_date, '%Y%m%d'), '00') AS je_day
  FROM schedule_lines s LEFT JOIN je ON je.sxjournalentryid = s.sxjeentryid
  WHERE upper(rtrim(s.sxrowdeleted)) = 'N' AND upper(rtrim(s.forecast_rowdeleted)) = 'N'
),
al AS (SELECT * FROM allocation_lines WHERE upper(rtrim(sxrowdeleted)) = 'N'),
ri AS (SELECT * FROM revenue_items WHERE upper(rtrim(sxrowdeleted)) = 'N' AND strpos(sxcode, '.') = 0)
SELECT DISTINCT iv.order_group_code, iv.sxbundleid, strftime(iv.alloc_begin, '%Y%m%d') AS alloc_begin,
  strftime(iv.alloc_end, '%Y%m%d') AS alloc_end, iv.sxallocoption, ri.sxcode, upper(rtrim(ri.sxsource)) AS sxsource,
  ri.billingaccount, COALESCE(ri.svitemid, '') AS svitemid, COALESCE(ri.svorderid, '') AS svorderid, ri.chargetype,
  COALESCE(ri.udac, '') AS udac, COALESCE(ri.printcode, '') AS printcode,
  CAST(COALESCE(ri.directoryissuenumber, 0) AS INTEGER) AS directoryissuenumber,
  CAST(trunc(ri.sxtermindays) AS INTEGER) AS pob_term_in_days,
  COALESCE(strftime(sl.forecast_startdate, '%Y%m%d'), '00') AS start_date,
  COALESCE(strftime(sl.forecast_enddate, '%Y%m%d'), '00') AS end_date,
  COALESCE(ri.producttype, '') AS producttype, ri.accounttype, upper(rtrim(ri.sxstatus)) AS sxstatus,
  ri.sxtrxoriginalamount AS pob_original_amount, ri.sxsspunitamount, upper(rtrim(al.sxexcluded)) AS sxexcluded,
  al.sxorigamount,
  CAST(CASE WHEN upper(rtrim(al.sxexcluded)) = 'Y' THEN 0 ELSE COALESCE(al.sxremainingpct, 100) END AS DECIMAL(9, 4)) AS remaining_pct,
  CAST(al.sxtermindays AS INTEGER) AS sxtermindays, al.sxfmv,
  CAST(CASE WHEN upper(rtrim(al.sxexcluded)) = 'Y' THEN 0
            ELSE round(al.sxorigamount * COALESCE(al.sxremainingpct, 100) / 100, 2) END AS DECIMAL(19, 4)) AS amount_to_allocate,
  al.sxallocamount, al.sxtrxamount, sl.rec_day AS old_recognition_date,
  CASE WHEN sl.sxactualdate IS NULL THEN sl.rec_ym || '-F'
       WHEN sl.rec_ym >= sl.je_ym THEN sl.je_ym || '-R' ELSE sl.je_ym || '-C' END AS recognition_label,
  CAST(CASE WHEN sl.sxactualdate IS NULL AND sl.rec_day >= strftime(iv.alloc_begin, '%Y%m%d') AND sl.rec_day <= strftime(iv.alloc_end, '%Y%m%d') THEN sl.sxtrxamount
            WHEN sl.sxactualdate IS NOT NULL AND sl.je_day >= strftime(iv.alloc_begin, '%Y%m%d') AND sl.je_day <= strftime(iv.alloc_end, '%Y%m%d') THEN sl.sxtrxamount
            ELSE 0 END AS DECIMAL(19, 4)) AS forecast_amount,
  upper(rtrim(sl.sxstatus)) AS forecast_status
FROM iv JOIN al ON al.order_group_code = iv.order_group_code AND al.sxbundleid = iv.sxbundleid
  JOIN ri ON ri.sxid = al.sxrevitemid
  JOIN sl ON sl.sxrevenueitemid = ri.sxid
