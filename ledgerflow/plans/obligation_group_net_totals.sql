-- Row count and net/positive/penny/negative totals per billing obligation group, net-zero groups dropped.
SELECT NULLIF(pob_productcode, '') AS pob_productcode, pob_dirissuenumber, NULLIF(pob_udac, '') AS pob_udac,
  NULLIF(pob_svorderid, '') AS pob_svorderid, NULLIF(pob_svitemid, '') AS pob_svitemid, count(*) AS rows,
  CAST(sum(pob_transactionamount) AS DECIMAL(29, 4)) AS net,
  CAST(sum(CASE WHEN pob_transactionamount > 0.01 THEN pob_transactionamount ELSE 0 END) AS DECIMAL(29, 4)) AS positive,
  CAST(sum(CASE WHEN pob_transactionamount = 0.01 THEN pob_transactionamount ELSE 0 END) AS DECIMAL(29, 4)) AS penny,
  CAST(sum(CASE WHEN pob_transactionamount < 0 THEN pob_transactionamount ELSE 0 END) AS DECIMAL(29, 4)) AS negative
FROM obligations WHERE pob_source = 'KGEN'
GROUP BY 1, 2, 3, 4, 5 HAVING sum(pob_transactionamount) <> 0
