-- Revenue items with status, source and soft-delete codes upper-cased and right-trimmed.
SELECT sxid, sxbookid, sxcode, upper(rtrim(sxsource)) AS sxsource, upper(rtrim(sxstatus)) AS sxstatus,
  order_group_id, order_group_code, upper(rtrim(order_group_status)) AS order_group_status,
  upper(rtrim(order_group_rowdeleted)) AS order_group_rowdeleted, upper(rtrim(sxrowdeleted)) AS sxrowdeleted
FROM revenue_items
