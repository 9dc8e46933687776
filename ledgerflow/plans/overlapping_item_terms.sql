WITH terms AS (
  SELECT id, pob_svorderid, pob_svitemid,
    CASE WHEN regexp_full_match(pob_revenuestart, '[0-9]{8}') THEN try_strptime(pob_revenuestart, '%Y%m%d')::DATE END AS s,
    CASE WHEN regexp_full_match(pob_revenueend, '[0-9]{8}') THEN try_strptime(pob_revenueend, '%Y%m%d')::DATE END AS e
  FROM obligations
  WHERE status = 'C' AND exclude_n IS DISTINCT FROM 'Y' AND pob_transactionamount > 0.01
    AND trim(pob_svorderid) <> '' AND trim(pob_svitemid) <> ''
)
SELECT a.id AS first_id, b.id AS second_id, a.pob_svorderid, a.pob_svitemid, greatest(a.s, b.s) AS overlap_start,
  least(a.e, b.e) AS overlap_end, date_diff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1 AS overlap_days
FROM terms a JOIN terms b ON a.pob_svorderid = b.pob_svorderid AND a.pob_svitemid = b.pob_svitemid
  AND a.id < b.id AND a.s <= a.e AND b.s <= b.e AND a.s <= b.e AND b.s <= a.e
