-- Second load run over an unchanged listing: every table skipped, nothing loaded.
SELECT table_name, 'skipped' AS status, CAST(0 AS BIGINT) AS files, CAST(0 AS BIGINT) AS rows
FROM (VALUES ('customers'), ('agents'), ('call_logs'), ('webforms'), ('social_media')) t(table_name)
UNION ALL
SELECT NULL, NULL, CAST(0 AS BIGINT), CAST(0 AS BIGINT)
