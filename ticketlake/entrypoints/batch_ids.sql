-- Per table with pending files: their count and the first 8 hex digits of the MD5 of the sorted URLs.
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
)
SELECT table_name, count(*) AS files,
       substr(md5(string_agg(file_path, ',' ORDER BY file_path)), 1, 8) AS batch_id
FROM pending GROUP BY table_name
