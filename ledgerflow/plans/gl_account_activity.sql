-- May 2024 journal lines scored against each physical account's own rules; the top score per line and account.
WITH j AS (
  SELECT DISTINCT
    CAST(ctcr_batch_prog_dt AS DATE) AS je_date, journal_id, trans_id, account_id,
    NULLIF(product_code, '') AS product_code, prod_issue_num,
    NULLIF(logical_acnt, '') AS logical_acnt, NULLIF(acnt_type, '') AS acnt_type,
    NULLIF(acnt_sub_type, '') AS acnt_sub_type, NULLIF(charging_type, '') AS charging_type,
    NULLIF(payment_method, '') AS payment_method, NULLIF(reason_code, '') AS reason_code,
    NULLIF(deposit_bank, '') AS deposit_bank, NULLIF(business_entity, '') AS business_entity,
    NULLIF(section_category, '') AS section_category, NULLIF(product_type, '') AS product_type,
    NULLIF(channel_code, '') AS channel_code, NULLIF(activity_type, '') AS activity_type,
    NULLIF(activity_sub_type, '') AS activity_sub_type,
    CASE WHEN cr_dr_ind = 'DR' THEN activity_amt ELSE -activity_amt END AS activity_amt
  FROM journal
  WHERE CAST(ctcr_batch_prog_dt AS DATE) BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
),
p AS (
  SELECT * FROM gl_priorities WHERE effective_to_date > TIMESTAMP '2024-11-01 00:00:00'
),
r AS (
  SELECT NULLIF(g.logical_account, '') AS logical_account,
    NULLIF(g.acnt_type, '') AS acnt_type, NULLIF(g.acnt_sub_type, '') AS acnt_sub_type,
    NULLIF(g.charging_type, '') AS charging_type, NULLIF(g.payment_method, '') AS payment_method,
    NULLIF(g.reason_code, '') AS reason_code, NULLIF(g.deposit_bank_code, '') AS deposit_bank_code,
    NULLIF(g.business_entity, '') AS business_entity, NULLIF(g.section_category, '') AS section_category,
    NULLIF(g.product_type, '') AS product_type, NULLIF(g.channel_code, '') AS channel_code,
    NULLIF(g.gl_physical_acnt, '') AS gl_physical_acnt,
    (CASE WHEN NULLIF(g.acnt_type, '') = '*' OR COALESCE(p.account_type_prty, 0) = 0 THEN 0 ELSE pow(2, 10 - p.account_type_prty) END)
  + (CASE WHEN NULLIF(g.acnt_sub_type, '') = '*' OR COALESCE(p.acnt_sub_type_prty, 0) = 0 THEN 0 ELSE pow(2, 10 - p.acnt_sub_type_prty) END)
  + (CASE WHEN NULLIF(g.charging_type, '') = '*' OR COALESCE(p.charging_type_prty, 0) = 0 THEN 0 ELSE pow(2, 10 - p.charging_type_prty) END)
  + (CASE WHEN NULLIF(g.payment_method, '') = '*' OR COALESCE(p.pmt_method_prty, 0) = 0 THEN 0 ELSE pow(2, 10 - p.pmt_method_prty) END)
  + (CASE WHEN NULLIF(g.reason_code, '') = '*' OR COALESCE(p.reason_code_prty, 0) = 0 THEN 0 ELSE pow(2, 10 - p.reason_code_prty) END)
  + (CASE WHEN NULLIF(g.deposit_bank_code, '') = '*' OR COALESCE(p.deposit_bank_prty, 0) = 0 THEN 0 ELSE pow(2, 10 - p.deposit_bank_prty) END)
  + (CASE WHEN NULLIF(g.business_entity, '') = '*' OR COALESCE(p.business_ent_prty, 0) = 0 THEN 0 ELSE pow(2, 10 - p.business_ent_prty) END)
  + (CASE WHEN NULLIF(g.section_category, '') = '*' OR COALESCE(p.sec_category_prty, 0) = 0 THEN 0 ELSE pow(2, 10 - p.sec_category_prty) END)
  + (CASE WHEN NULLIF(g.product_type, '') = '*' OR COALESCE(p.product_type_prty, 0) = 0 THEN 0 ELSE pow(2, 10 - p.product_type_prty) END)
  + (CASE WHEN NULLIF(g.channel_code, '') = '*' OR COALESCE(p.channel_code_prty, 0) = 0 THEN 0 ELSE pow(2, 10 - p.channel_code_prty) END)
    AS score
  FROM gl_rules g JOIN p ON NULLIF(g.logical_account, '') = NULLIF(p.gl_logical_acnt, '')
  WHERE g.effective_to_date > TIMESTAMP '2024-11-01 00:00:00'
),
m AS (
  SELECT j.*, r.gl_physical_acnt, r.score
  FROM j JOIN r ON j.logical_acnt = r.logical_account
   AND j.acnt_type IS NOT NULL AND (r.acnt_type = '*' OR r.acnt_type = j.acnt_type)
   AND j.acnt_sub_type IS NOT NULL AND (r.acnt_sub_type = '*' OR r.acnt_sub_type = j.acnt_sub_type)
   AND (r.charging_type = '*' OR r.charging_type = COALESCE(j.charging_type, 'NULL'))
   AND (r.payment_method = '*' OR r.payment_method = COALESCE(j.payment_method, 'NULL'))
   AND (r.reason_code = '*' OR r.reason_code = COALESCE(j.reason_code, 'NULL'))
   AND (r.deposit_bank_code = '*' OR r.deposit_bank_code = COALESCE(j.deposit_bank, 'NULL'))
   AND (r.business_entity = '*' OR r.business_entity = COALESCE(j.business_entity, 'NULL'))
   AND (r.section_category = '*' OR r.section_category = COALESCE(j.section_category, 'NULL'))
   AND (r.product_type = '*' OR r.product_type = COALESCE(j.product_type, 'NULL'))
   AND (r.channel_code = '*' OR r.channel_code = COALESCE(j.channel_code, 'NULL'))
),
best AS (SELECT journal_id, gl_physical_acnt, max(score) AS top FROM m GROUP BY journal_id, gl_physical_acnt)
SELECT m.je_date, m.trans_id, m.journal_id, m.logical_acnt, m.acnt_type, m.acnt_sub_type, m.charging_type,
  m.payment_method, m.reason_code, m.deposit_bank, m.business_entity, m.section_category, m.product_type,
  m.channel_code, CAST(m.activity_amt AS DECIMAL(19, 4)) AS activity_amt, CAST(m.score AS BIGINT) AS match_value,
  m.gl_physical_acnt
FROM m JOIN best ON m.journal_id = best.journal_id AND m.gl_physical_acnt = best.gl_physical_acnt AND m.score = best.top
