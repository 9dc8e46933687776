-- October 2024 lines no live rule matches, with the account most often assigned to lines sharing their attributes.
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
train AS (SELECT m.* FROM m JOIN best ON m.journal_id = best.journal_id AND m.score = best.top),
unmatched AS (
  SELECT journal_id, min(je_date) AS je_date, min(account_id) AS account_id, min(logical_acnt) AS logical_acnt,
    min(acnt_type) AS acnt_type, min(acnt_sub_type) AS acnt_sub_type, min(charging_type) AS charging_type,
    min(product_type) AS product_type, min(reason_code) AS reason_code, CAST(min(activity_amt) AS DECIMAL(19, 4)) AS activity_amt
  FROM j
  WHERE je_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31' AND journal_id NOT IN (SELECT journal_id FROM m)
  GROUP BY journal_id
),
c0 AS (SELECT logical_acnt, acnt_type, acnt_sub_type, charging_type, product_type, reason_code, gl_physical_acnt AS account, count(*) AS n FROM train GROUP BY ALL),
f0 AS (
  SELECT logical_acnt, acnt_type, acnt_sub_type, charging_type, product_type, reason_code, arg_max(account, (n, account)) AS account, max(n) AS support, max(n) / sum(n) AS confidence
  FROM c0 GROUP BY ALL
),
c1 AS (SELECT logical_acnt, acnt_type, acnt_sub_type, charging_type, product_type, gl_physical_acnt AS account, count(*) AS n FROM train GROUP BY ALL),
f1 AS (
  SELECT logical_acnt, acnt_type, acnt_sub_type, charging_type, product_type, arg_max(account, (n, account)) AS account, max(n) AS support, max(n) / sum(n) AS confidence
  FROM c1 GROUP BY ALL
),
c2 AS (SELECT logical_acnt, acnt_type, acnt_sub_type, gl_physical_acnt AS account, count(*) AS n FROM train GROUP BY ALL),
f2 AS (
  SELECT logical_acnt, acnt_type, acnt_sub_type, arg_max(account, (n, account)) AS account, max(n) AS support, max(n) / sum(n) AS confidence
  FROM c2 GROUP BY ALL
),
c3 AS (SELECT logical_acnt, acnt_type, gl_physical_acnt AS account, count(*) AS n FROM train GROUP BY ALL),
f3 AS (
  SELECT logical_acnt, acnt_type, arg_max(account, (n, account)) AS account, max(n) AS support, max(n) / sum(n) AS confidence
  FROM c3 GROUP BY ALL
),
c4 AS (SELECT logical_acnt, gl_physical_acnt AS account, count(*) AS n FROM train GROUP BY ALL),
f4 AS (
  SELECT logical_acnt, arg_max(account, (n, account)) AS account, max(n) AS support, max(n) / sum(n) AS confidence
  FROM c4 GROUP BY ALL
)
SELECT u.journal_id, u.je_date, u.account_id, u.logical_acnt, u.acnt_type, u.acnt_sub_type, u.charging_type,
  u.product_type, u.reason_code, u.activity_amt, COALESCE(f0.account, f1.account, f2.account, f3.account, f4.account) AS suggested_account, COALESCE(f0.support, f1.support, f2.support, f3.support, f4.support) AS support,
  COALESCE(f0.confidence, f1.confidence, f2.confidence, f3.confidence, f4.confidence) AS confidence, CASE WHEN f0.account IS NOT NULL THEN 0 WHEN f1.account IS NOT NULL THEN 1 WHEN f2.account IS NOT NULL THEN 2 WHEN f3.account IS NOT NULL THEN 3 WHEN f4.account IS NOT NULL THEN 4 END AS level
FROM unmatched u
LEFT JOIN f0 ON u.logical_acnt IS NOT DISTINCT FROM f0.logical_acnt AND u.acnt_type IS NOT DISTINCT FROM f0.acnt_type AND u.acnt_sub_type IS NOT DISTINCT FROM f0.acnt_sub_type AND u.charging_type IS NOT DISTINCT FROM f0.charging_type AND u.product_type IS NOT DISTINCT FROM f0.product_type AND u.reason_code IS NOT DISTINCT FROM f0.reason_code
LEFT JOIN f1 ON u.logical_acnt IS NOT DISTINCT FROM f1.logical_acnt AND u.acnt_type IS NOT DISTINCT FROM f1.acnt_type AND u.acnt_sub_type IS NOT DISTINCT FROM f1.acnt_sub_type AND u.charging_type IS NOT DISTINCT FROM f1.charging_type AND u.product_type IS NOT DISTINCT FROM f1.product_type
LEFT JOIN f2 ON u.logical_acnt IS NOT DISTINCT FROM f2.logical_acnt AND u.acnt_type IS NOT DISTINCT FROM f2.acnt_type AND u.acnt_sub_type IS NOT DISTINCT FROM f2.acnt_sub_type
LEFT JOIN f3 ON u.logical_acnt IS NOT DISTINCT FROM f3.logical_acnt AND u.acnt_type IS NOT DISTINCT FROM f3.acnt_type
LEFT JOIN f4 ON u.logical_acnt IS NOT DISTINCT FROM f4.logical_acnt
