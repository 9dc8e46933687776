-- Version history of each invoice file.
WITH v AS (
  SELECT file_seq_num, version_num,
    bool_or(file_status = 'LC') AS has_lc,
    min(file_created_dt) FILTER (WHERE file_status = 'LC') AS lc_created,
    count(*) FILTER (WHERE last_version_ind = 'Y') AS current_lines
  FROM invoice_lines GROUP BY 1, 2
),
f AS (
  SELECT file_seq_num, count(*) AS versions, max(version_num) AS max_version,
    max(version_num) FILTER (WHERE has_lc) AS latest_lc_version
  FROM v GROUP BY 1
)
SELECT f.file_seq_num, f.versions, CAST(f.max_version AS INTEGER) AS max_version,
  CAST(f.latest_lc_version AS INTEGER) AS latest_lc_version,
  CAST(date_trunc('month', v.lc_created) AS DATE) AS lc_load_month, coalesce(v.current_lines, 0) AS lines_current
FROM f LEFT JOIN v ON v.file_seq_num = f.file_seq_num AND v.version_num = f.latest_lc_version
