-- Journal ids delivered more than once, with copy count and whether the copies agree.
SELECT journal_id, count(*) AS copies, count(DISTINCT journal) = 1 AS identical,
  min(ctcr_batch_prog_dt) AS first_batch
FROM journal GROUP BY journal_id HAVING count(*) >= 2
