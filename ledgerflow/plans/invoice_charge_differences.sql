-- Charge records whose current invoice lines are missing or differ in amount.
WITH c AS (
  SELECT account_id, NULLIF(mbs_kgen_record_id, '') AS rec, sum(cr_dr_amt) AS element_amount
  FROM charge_elements WHERE taxable_element_id IS NULL AND NULLIF(mbs_kgen_record_id, '') IS NOT NULL
  GROUP BY 1, 2
),
i AS (
  SELECT account_id, NULLIF(mbs_kgen_record_id, '') AS rec, sum(line_amt) AS invoice_amount
  FROM invoice_lines WHERE last_version_ind = 'Y' GROUP BY 1, 2
)
SELECT c.account_id, c.rec AS mbs_kgen_record_id, CAST(c.element_amount AS DECIMAL(29, 4)) AS element_amount,
  CAST(i.invoice_amount AS DECIMAL(29, 4)) AS invoice_amount,
  CASE WHEN i.invoice_amount IS NULL THEN 'MISSING' ELSE 'DIFFERENT' END AS status
FROM c LEFT JOIN i ON i.account_id = c.account_id AND i.rec = c.rec
WHERE i.invoice_amount IS NULL OR i.invoice_amount <> c.element_amount
