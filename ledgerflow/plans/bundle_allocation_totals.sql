-- Per allocation bundle: original, fair-value, allocated and to-allocate totals.
WITH l AS (
  SELECT *, CASE WHEN upper(rtrim(sxexcluded)) = 'Y' THEN 0
                 ELSE round(sxorigamount * COALESCE(sxremainingpct, 100) / 100, 2) END AS to_alloc
  FROM allocation_lines WHERE upper(rtrim(sxrowdeleted)) = 'N' AND upper(rtrim(bundle_rowdeleted)) = 'N'
)
SELECT sxbundleid, min(order_group_code) AS order_group_code, count(*) AS items,
  CAST(sum(sxorigamount) AS DECIMAL(29, 4)) AS orig, CAST(sum(sxfmv) AS DECIMAL(29, 4)) AS fmv,
  CAST(sum(sxallocamount) AS DECIMAL(29, 4)) AS allocated, CAST(sum(to_alloc) AS DECIMAL(29, 4)) AS to_allocate,
  CAST(sum(sxallocamount) - sum(to_alloc) AS DECIMAL(29, 4)) AS difference
FROM l GROUP BY sxbundleid
