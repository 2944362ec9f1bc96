-- Summary of loading all five raw tables: pending files and appended rows per table, plus a total.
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
feed_files AS (
  SELECT 'customers' AS table_name, source_file FROM customer_feed
  UNION ALL SELECT 'agents', source_file FROM agent_sheet
  UNION ALL SELECT 'call_logs', source_file FROM call_log_feed
  UNION ALL SELECT 'webforms', source_file FROM webform_feed
  UNION ALL SELECT 'social_media', source_file FROM social_feed
),
tables(table_name) AS (VALUES ('customers'), ('agents'), ('call_logs'), ('webforms'), ('social_media')),
per_table AS (
  SELECT t.table_name,
         (SELECT count(*) FROM pending p WHERE p.table_name = t.table_name) AS files,
         (SELECT count(*) FROM feed_files f JOIN pending p
            ON p.table_name = f.table_name AND p.object_key = f.source_file
          WHERE f.table_name = t.table_name) AS rows
  FROM tables t
)
SELECT table_name, CASE WHEN files > 0 THEN 'success' ELSE 'skipped' END AS status,
       CAST(files AS BIGINT) AS files, CAST(rows AS BIGINT) AS rows
FROM per_table
UNION ALL
SELECT NULL, NULL, CAST(sum(files) AS BIGINT), CAST(sum(rows) AS BIGINT) FROM per_table
