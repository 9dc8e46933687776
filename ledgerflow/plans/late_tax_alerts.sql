WITH lines AS (
  SELECT DISTINCT j.journal_id, j.account_id, j.ctcr_batch_prog_dt, coalesce(j.posting_date, j.ctcr_batch_prog_dt) AS posted, j.logical_acnt,
    j.activity_type, j.charging_type, j.reason_code, CASE WHEN j.cr_dr_ind = 'DR' THEN j.activity_amt ELSE -j.activity_amt END AS amount,
    nullif(substring(e.mbs_kgen_record_id, 2, 14), '') AS record, j.ar_entity_id, e.taxable_element_id
  FROM journal j JOIN charge_elements e ON e.account_id = j.account_id AND e.cr_dr_element_id = j.ar_entity_id
), charges AS (
  SELECT *, posted + INTERVAL 720 HOUR AS deadline,
    CASE WHEN charging_type = 'ACC' AND reason_code IN ('SCRV', 'SCSA') THEN account_id || 'SCTX' ELSE coalesce(record, ar_entity_id::VARCHAR) END AS sync
  FROM lines WHERE logical_acnt = 'UNBILLED' AND activity_type IN ('CHGR', 'CHGW')
), taxes AS (
  SELECT *, CASE WHEN reason_code = 'SCTX' THEN account_id || 'SCTX' ELSE coalesce(record, taxable_element_id::VARCHAR) END AS sync
  FROM lines WHERE logical_acnt = 'TAX-LIAB'
)
SELECT journal_id, account_id, sync AS tax_sync, ctcr_batch_prog_dt, deadline, amount AS charge_amt
FROM charges c
WHERE deadline < TIMESTAMP '2025-06-30' AND NOT EXISTS (
  SELECT 1 FROM taxes t WHERE t.account_id = c.account_id AND t.sync = c.sync AND t.ctcr_batch_prog_dt = c.ctcr_batch_prog_dt AND t.posted <= c.deadline)
