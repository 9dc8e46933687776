-- The landed sales feed: every sales row, blank text as NULL, with its source system and creation month last.
SELECT id, NULLIF(order_id, '') AS order_id, NULLIF(sv_item_id, '') AS sv_item_id, NULLIF(product_code, '') AS product_code,
  product_issue_num, NULLIF(udac, '') AS udac, serial_id, NULLIF(status, '') AS status,
  NULLIF(transaction_type, '') AS transaction_type, NULLIF(is_coupon, '') AS is_coupon, NULLIF(status_name, '') AS status_name,
  NULLIF(ctcr_batch_prog_id, '') AS ctcr_batch_prog_id, NULLIF(autorenew_ind, '') AS autorenew_ind,
  NULLIF(autorenew, '') AS autorenew, transaction_amount, contract_term, created_date,
  NULLIF(source_system, '') AS source_system, strftime(created_date, '%Y-%m') AS created_month
FROM sales_txns
