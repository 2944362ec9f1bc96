-- Ledger after loading every pending file: their rows replaced or added with true row counts.
WITH loadable AS (
  SELECT * FROM (
    SELECT CASE WHEN starts_with(object_key, 'raw_datas/customers/') THEN 'customers'
                WHEN starts_with(object_key, 'raw_datas/agents/') THEN 'agents'
                WHEN starts_with(object_key, 'raw_datas/callcenters/') THEN 'call_logs'
                WHEN starts_with(object_key, 'raw_datas/webforms/') THEN 'webforms'
                WHEN starts_with(object_key, 'raw_datas/socialmedias/') THEN 'social_media' END AS table_name,
           object_key, 's3://cs-raw-lake-demo/' || object_key AS file_path, CAST(size AS BIGINT) AS size,
           date_trunc('second', last_modified) AS last_modified, trim(etag, '"') AS etag
    FROM lake_listing
    WHERE ends_with(lower(object_key), '.parquet'))
  WHERE table_name IS NOT NULL
),
pending AS (
  SELECT l.*, CASE WHEN EXISTS (SELECT 1 FROM load_ledger g
                                WHERE g.table_name = l.table_name AND g.file_path = l.file_path)
                   THEN 'changed' ELSE 'new' END AS status
  FROM loadable l
  WHERE NOT EXISTS (SELECT 1 FROM load_ledger g
                    WHERE g.table_name = l.table_name AND g.file_path = l.file_path
                      AND g.file_etag = l.etag AND g.file_size = l.size)
),
counts AS (
  SELECT 'customers' AS table_name, source_file, count(*) AS n FROM customer_feed GROUP BY source_file
  UNION ALL SELECT 'agents', source_file, count(*) FROM agent_sheet GROUP BY source_file
  UNION ALL SELECT 'call_logs', source_file, count(*) FROM call_log_feed GROUP BY source_file
  UNION ALL SELECT 'webforms', source_file, count(*) FROM webform_feed GROUP BY source_file
  UNION ALL SELECT 'social_media', source_file, count(*) FROM social_feed GROUP BY source_file
)
SELECT table_name, file_path, file_etag, CAST(file_size AS BIGINT) AS file_size, last_modified, processed_at,
       CAST(rows_loaded AS BIGINT) AS rows_loaded
FROM load_ledger g
WHERE NOT EXISTS (SELECT 1 FROM pending p WHERE p.table_name = g.table_name AND p.file_path = g.file_path)
UNION ALL
SELECT p.table_name, p.file_path, p.etag, p.size, p.last_modified, TIMESTAMP '2026-01-01 06:00:00',
       CAST(coalesce(c.n, 0) AS BIGINT)
FROM pending p LEFT JOIN counts c ON c.table_name = p.table_name AND c.source_file = p.object_key
