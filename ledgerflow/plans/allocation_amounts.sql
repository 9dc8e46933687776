-- Amount left to allocate for each live allocation line.
SELECT sxbundleid, sxrevitemid, sxorigamount,
  CAST(CASE WHEN upper(rtrim(sxexcluded)) = 'Y' THEN 0 ELSE COALESCE(sxremainingpct, 100) END AS DECIMAL(9, 4)) AS remaining_pct,
  CAST(CASE WHEN upper(rtrim(sxexcluded)) = 'Y' THEN 0
            ELSE round(sxorigamount * COALESCE(sxremainingpct, 100) / 100, 2) END AS DECIMAL(19, 4)) AS amount_to_allocate
FROM allocation_lines WHERE upper(rtrim(sxrowdeleted)) = 'N'
