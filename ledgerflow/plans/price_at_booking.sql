WITH prices AS (
  SELECT order_id, sv_item_id, created_date, max(id) AS id, arg_max(transaction_amount, id) AS amount
  FROM sales_txns
  WHERE source_system = 'SFDC' AND status = 'P' AND nullif(is_coupon, '') IS NULL AND nullif(transaction_type, '') <> 'C'
    AND transaction_amount <> 0 AND nullif(status_name, '') <> 'Completed - Cancelled' AND order_id <> '' AND sv_item_id <> ''
  GROUP BY ALL
)
SELECT o.id, o.created_date, p.id AS price_id, p.amount AS monthly_price, p.created_date AS price_from
FROM obligations o LEFT JOIN prices p
  ON o.pob_svorderid = p.order_id AND o.pob_svitemid = p.sv_item_id AND p.created_date <= o.created_date
  AND NOT EXISTS (SELECT 1 FROM prices q WHERE q.order_id = p.order_id AND q.sv_item_id = p.sv_item_id
                  AND q.created_date > p.created_date AND q.created_date <= o.created_date)
WHERE o.pob_source = 'SFDC'
