-- Live GL rules that can tie, and no rule of a higher score wins wherever they do.
WITH p AS (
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
pairs AS (
  SELECT DISTINCT a.logical_account,
    CASE WHEN a.acnt_type = '*' THEN b.acnt_type ELSE a.acnt_type END AS acnt_type,
    CASE WHEN a.acnt_sub_type = '*' THEN b.acnt_sub_type ELSE a.acnt_sub_type END AS acnt_sub_type,
    CASE WHEN a.charging_type = '*' THEN b.charging_type ELSE a.charging_type END AS charging_type,
    CASE WHEN a.payment_method = '*' THEN b.payment_method ELSE a.payment_method END AS payment_method,
    CASE WHEN a.reason_code = '*' THEN b.reason_code ELSE a.reason_code END AS reason_code,
    CASE WHEN a.deposit_bank_code = '*' THEN b.deposit_bank_code ELSE a.deposit_bank_code END AS deposit_bank_code,
    CASE WHEN a.business_entity = '*' THEN b.business_entity ELSE a.business_entity END AS business_entity,
    CASE WHEN a.section_category = '*' THEN b.section_category ELSE a.section_category END AS section_category,
    CASE WHEN a.product_type = '*' THEN b.product_type ELSE a.product_type END AS product_type,
    CASE WHEN a.channel_code = '*' THEN b.channel_code ELSE a.channel_code END AS channel_code,
    a.gl_physical_acnt AS first_account, b.gl_physical_acnt AS second_account, a.score
  FROM r a JOIN r b ON a.logical_account = b.logical_account AND a.score = b.score AND a.gl_physical_acnt < b.gl_physical_acnt
    AND (a.acnt_type = b.acnt_type OR (a.acnt_type = '*' AND b.acnt_type IS NOT NULL) OR (b.acnt_type = '*' AND a.acnt_type IS NOT NULL))
    AND (a.acnt_sub_type = b.acnt_sub_type OR (a.acnt_sub_type = '*' AND b.acnt_sub_type IS NOT NULL) OR (b.acnt_sub_type = '*' AND a.acnt_sub_type IS NOT NULL))
    AND (a.charging_type = b.charging_type OR (a.charging_type = '*' AND b.charging_type IS NOT NULL) OR (b.charging_type = '*' AND a.charging_type IS NOT NULL))
    AND (a.payment_method = b.payment_method OR (a.payment_method = '*' AND b.payment_method IS NOT NULL) OR (b.payment_method = '*' AND a.payment_method IS NOT NULL))
    AND (a.reason_code = b.reason_code OR (a.reason_code = '*' AND b.reason_code IS NOT NULL) OR (b.reason_code = '*' AND a.reason_code IS NOT NULL))
    AND (a.deposit_bank_code = b.deposit_bank_code OR (a.deposit_bank_code = '*' AND b.deposit_bank_code IS NOT NULL) OR (b.deposit_bank_code = '*' AND a.deposit_bank_code IS NOT NULL))
    AND (a.business_entity = b.business_entity OR (a.business_entity = '*' AND b.business_entity IS NOT NULL) OR (b.business_entity = '*' AND a.business_entity IS NOT NULL))
    AND (a.section_category = b.section_category OR (a.section_category = '*' AND b.section_category IS NOT NULL) OR (b.section_category = '*' AND a.section_category IS NOT NULL))
    AND (a.product_type = b.product_type OR (a.product_type = '*' AND b.product_type IS NOT NULL) OR (b.product_type = '*' AND a.product_type IS NOT NULL))
    AND (a.channel_code = b.channel_code OR (a.channel_code = '*' AND b.channel_code IS NOT NULL) OR (b.channel_code = '*' AND a.channel_code IS NOT NULL))
)
SELECT * REPLACE (CAST(score AS BIGINT) AS score) FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.logical_account = p.logical_account AND r.score > p.score
  AND (r.acnt_type = '*' OR r.acnt_type = p.acnt_type)
  AND (r.acnt_sub_type = '*' OR r.acnt_sub_type = p.acnt_sub_type)
  AND (r.charging_type = '*' OR r.charging_type = p.charging_type)
  AND (r.payment_method = '*' OR r.payment_method = p.payment_method)
  AND (r.reason_code = '*' OR r.reason_code = p.reason_code)
  AND (r.deposit_bank_code = '*' OR r.deposit_bank_code = p.deposit_bank_code)
  AND (r.business_entity = '*' OR r.business_entity = p.business_entity)
  AND (r.section_category = '*' OR r.section_category = p.section_category)
  AND (r.product_type = '*' OR r.product_type = p.product_type)
  AND (r.channel_code = '*' OR r.channel_code = p.channel_code))
