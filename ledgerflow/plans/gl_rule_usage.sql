-- Lines each distinct live GL rule matches and wins, over all batch dates.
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
best AS (SELECT journal_id, max(score) AS top FROM m GROUP BY journal_id),
rules AS (SELECT DISTINCT logical_account, acnt_type, acnt_sub_type, charging_type, payment_method, reason_code,
  deposit_bank_code, business_entity, section_category, product_type, channel_code, gl_physical_acnt, score FROM r),
pairs AS (
  SELECT rules.logical_account, rules.acnt_type, rules.acnt_sub_type, rules.charging_type, rules.payment_method,
    rules.reason_code, rules.deposit_bank_code, rules.business_entity, rules.section_category, rules.product_type,
    rules.channel_code, rules.gl_physical_acnt, j.journal_id, j.activity_amt,
    rules.score = best.top AS won
  FROM j JOIN rules ON j.logical_acnt = rules.logical_account
   AND j.acnt_type IS NOT NULL AND (rules.acnt_type = '*' OR rules.acnt_type = j.acnt_type)
   AND j.acnt_sub_type IS NOT NULL AND (rules.acnt_sub_type = '*' OR rules.acnt_sub_type = j.acnt_sub_type)
   AND (rules.charging_type = '*' OR rules.charging_type = COALESCE(j.charging_type, 'NULL'))
   AND (rules.payment_method = '*' OR rules.payment_method = COALESCE(j.payment_method, 'NULL'))
   AND (rules.reason_code = '*' OR rules.reason_code = COALESCE(j.reason_code, 'NULL'))
   AND (rules.deposit_bank_code = '*' OR rules.deposit_bank_code = COALESCE(j.deposit_bank, 'NULL'))
   AND (rules.business_entity = '*' OR rules.business_entity = COALESCE(j.business_entity, 'NULL'))
   AND (rules.section_category = '*' OR rules.section_category = COALESCE(j.section_category, 'NULL'))
   AND (rules.product_type = '*' OR rules.product_type = COALESCE(j.product_type, 'NULL'))
   AND (rules.channel_code = '*' OR rules.channel_code = COALESCE(j.channel_code, 'NULL'))
  JOIN best ON best.journal_id = j.journal_id
),
per_line AS (
  SELECT logical_account, acnt_type, acnt_sub_type, charging_type, payment_method, reason_code, deposit_bank_code,
    business_entity, section_category, product_type, channel_code, gl_physical_acnt, journal_id,
    bool_or(won) AS won, min(activity_amt) AS amt
  FROM pairs GROUP BY ALL
),
per_rule AS (
  SELECT logical_account, acnt_type, acnt_sub_type, charging_type, payment_method, reason_code, deposit_bank_code,
    business_entity, section_category, product_type, channel_code, gl_physical_acnt,
    count(*) AS matched_lines, count(*) FILTER (WHERE won) AS won_lines,
    sum(CASE WHEN won THEN amt ELSE 0 END) AS won_amount
  FROM per_line GROUP BY ALL
),
distinct_rules AS (SELECT DISTINCT logical_account, acnt_type, acnt_sub_type, charging_type, payment_method,
  reason_code, deposit_bank_code, business_entity, section_category, product_type, channel_code, gl_physical_acnt FROM r)
SELECT d.*, CAST(COALESCE(pr.matched_lines, 0) AS BIGINT) AS matched_lines,
  CAST(COALESCE(pr.won_lines, 0) AS BIGINT) AS won_lines,
  CAST(COALESCE(pr.won_amount, 0) AS DECIMAL(29, 4)) AS won_amount
FROM distinct_rules d LEFT JOIN per_rule pr
  ON d.logical_account IS NOT DISTINCT FROM pr.logical_account AND d.acnt_type IS NOT DISTINCT FROM pr.acnt_type
 AND d.acnt_sub_type IS NOT DISTINCT FROM pr.acnt_sub_type AND d.charging_type IS NOT DISTINCT FROM pr.charging_type
 AND d.payment_method IS NOT DISTINCT FROM pr.payment_method AND d.reason_code IS NOT DISTINCT FROM pr.reason_code
 AND d.deposit_bank_code IS NOT DISTINCT FROM pr.deposit_bank_code AND d.business_entity IS NOT DISTINCT FROM pr.business_entity
 AND d.section_category IS NOT DISTINCT FROM pr.section_category AND d.product_type IS NOT DISTINCT FROM pr.product_type
 AND d.channel_code IS NOT DISTINCT FROM pr.channel_code AND d.gl_physical_acnt IS NOT DISTINCT FROM pr.gl_physical_acnt
