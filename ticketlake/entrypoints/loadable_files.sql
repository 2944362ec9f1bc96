-- Parquet objects under each raw table's lake prefix, with URL, unquoted tag and whole-second time.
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
)
SELECT * FROM loadable
