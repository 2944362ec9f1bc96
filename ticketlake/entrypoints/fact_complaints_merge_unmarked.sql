-- Merge that ignores the mark: rows of every pending complaint file, newest per id, replace
-- every existing row of their id.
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
staged AS (
  SELECT 'call_logs' AS table_name, source_file, call_id AS complaint_id, customer_id, agent_id, complaint_category,
         resolution_status, call_start_time AS complaint_date, call_end_time AS resolution_date,
         'call' AS channel, load_timestamp
  FROM call_log_feed WHERE call_id IS NOT NULL
  UNION ALL
  SELECT 'webforms', source_file, request_id, customer_id, agent_id, complaint_category, resolution_status,
         request_date, resolution_date, 'webform', load_timestamp
  FROM webform_feed WHERE request_id IS NOT NULL
  UNION ALL
  SELECT 'social_media', source_file, complaint_id, customer_id, agent_id, complaint_category, resolution_status,
         request_date, resolution_date, 'social', load_timestamp
  FROM social_feed WHERE complaint_id IS NOT NULL
), existing AS (
  SELECT * FROM staged s
  WHERE EXISTS (SELECT 1 FROM load_ledger g
                WHERE g.table_name = s.table_name AND g.file_path = 's3://cs-raw-lake-demo/' || s.source_file)
),
delta AS (
  SELECT complaint_id, customer_id, agent_id, complaint_category, resolution_status, complaint_date, resolution_date, channel, load_timestamp FROM (
    SELECT *, row_number() OVER (
    PARTITION BY complaint_id
    ORDER BY load_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, agent_id DESC NULLS LAST,
             complaint_category DESC NULLS LAST, resolution_status DESC NULLS LAST,
             complaint_date DESC NULLS LAST, resolution_date DESC NULLS LAST, channel DESC NULLS LAST) AS rn
    FROM staged s
    WHERE EXISTS (SELECT 1 FROM pending p WHERE p.table_name = s.table_name AND p.object_key = s.source_file))
  WHERE rn = 1
)
SELECT complaint_id, customer_id, agent_id, complaint_category, resolution_status, complaint_date, resolution_date, channel, load_timestamp FROM existing e WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.complaint_id = e.complaint_id)
UNION ALL
SELECT complaint_id, customer_id, agent_id, complaint_category, resolution_status, complaint_date, resolution_date, channel, load_timestamp FROM delta
