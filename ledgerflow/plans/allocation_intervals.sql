-- Validity interval of each active allocation bundle per order group, as of 2025-06-30.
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
)
SELECT * FROM s WHERE alloc_begin < alloc_end
