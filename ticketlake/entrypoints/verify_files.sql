-- Verdict for every URL the ledger records: ok, bad_url (other scheme or bucket) or missing.
WITH wanted AS (SELECT DISTINCT file_path FROM load_ledger)
SELECT file_path,
       CASE WHEN starts_with(file_path, 's3://cs-raw-lake-demo/') THEN substr(file_path, 23) END AS object_key,
       CASE WHEN NOT starts_with(file_path, 's3://cs-raw-lake-demo/') THEN 'bad_url'
            WHEN EXISTS (SELECT 1 FROM lake_listing k WHERE k.object_key = substr(file_path, 23)) THEN 'ok'
            ELSE 'missing' END AS verdict
FROM wanted
