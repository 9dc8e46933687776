-- Auto-renewed billing yearly obligations (month 2024-10, year 2024): link type and matching renewal rows.
WITH o AS (
  SELECT id, order_code, NULLIF(pob_productcode, '') AS pob_productcode, pob_dirissuenumber, NULLIF(pob_udac, '') AS pob_udac,
    NULLIF(pob_svorderid, '') AS pob_svorderid, NULLIF(pob_svitemid, '') AS pob_svitemid,
    NULLIF(pob_revenuestart, '') AS pob_revenuestart, NULLIF(pob_revenueend, '') AS pob_revenueend,
    NULLIF(pob_producttype, '') AS pob_producttype, NULLIF(pob_alloc_map, '') AS pob_alloc_map, pob_source,
    NULLIF(txn_status_code, '') AS txn_status_code, NULLIF(is_coupon, '') AS is_coupon, status, created_date,
    serial_id, NULLIF(exclude_n, '') AS exclude_n, pob_transactionamount
  FROM obligations
),
orders AS (
  SELECT DISTINCT order_code FROM o
  WHERE pob_alloc_map = 'O' AND status = 'C' AND created_date <= TIMESTAMP '2024-11-30 00:00:00'
    AND ((pob_producttype = 'Y' AND TRY_CAST(substring(pob_revenuestart, 1, 4) AS INTEGER) = 2024)
      OR (pob_producttype <> 'Y' AND TRY_CAST(substring(pob_revenuestart, 1, 4) AS INTEGER) <= 2024
          AND TRY_CAST(substring(pob_revenueend, 1, 4) AS INTEGER) >= 2024))
),
c0 AS (
  SELECT o.*, sum(pob_transactionamount) OVER (PARTITION BY pob_productcode, pob_dirissuenumber, pob_udac, pob_svorderid, pob_svitemid) AS net
  FROM o WHERE order_code IN (SELECT order_code FROM orders)
    AND pob_alloc_map = 'O' AND status = 'C' AND created_date <= TIMESTAMP '2024-11-30 00:00:00'
    AND pob_producttype = 'Y' AND pob_source = 'KGEN' AND exclude_n IS NULL AND COALESCE(is_coupon, 'N') = 'N'
),
c AS (SELECT * FROM c0 WHERE net <> 0),
k AS (
  SELECT * FROM sales_txns WHERE source_system = 'KGEN'
    AND (ctcr_batch_prog_id = 'BCUPDT' OR autorenew_ind = 'Y' OR autorenew = 'A')
),
links AS (
  SELECT c.id, 'OrderItem' AS link_type, k.created_date
  FROM c JOIN k ON c.serial_id IS NULL AND k.status = 'P' AND k.created_date <= TIMESTAMP '2024-10-31 00:00:00'
    AND k.product_code = c.pob_productcode AND k.product_issue_num = c.pob_dirissuenumber
    AND k.sv_item_id = c.pob_svitemid AND k.udac = c.pob_udac
  UNION ALL
  SELECT c.id, CASE WHEN c.txn_status_code IS NULL THEN 'Serial' ELSE 'SerialNew' END, k.created_date
  FROM c JOIN k ON c.serial_id IS NOT NULL AND k.serial_id = c.serial_id
)
SELECT id, min(link_type) AS link_type, count(*) AS renewal_rows, min(created_date) AS first_renewal
FROM links GROUP BY id
