-- CRM order items whose first and latest processed prices differ.
WITH s AS (
  SELECT * FROM sales_txns WHERE source_system = 'SFDC' AND status = 'P'
    AND NULLIF(order_id, '') IS NOT NULL AND NULLIF(sv_item_id, '') IS NOT NULL
),
m AS (SELECT order_id, sv_item_id, min(id) AS first_id, max(id) AS latest_id FROM s GROUP BY 1, 2)
SELECT m.order_id, m.sv_item_id, m.first_id, f.transaction_amount AS first_amount, m.latest_id,
  l.transaction_amount AS latest_amount, CAST(l.transaction_amount - f.transaction_amount AS DECIMAL(19, 4)) AS change
FROM m JOIN s f ON f.order_id = m.order_id AND f.sv_item_id = m.sv_item_id AND f.id = m.first_id
  JOIN s l ON l.order_id = m.order_id AND l.sv_item_id = m.sv_item_id AND l.id = m.latest_id
WHERE f.transaction_amount <> l.transaction_amount
