-- Per raw table: newest stamp, and whether any row was stamped at or after 2025-12-31 00:00.
WITH t AS (
  SELECT 'customers' AS table_name, load_timestamp FROM customer_feed
  UNION ALL SELECT 'agents', load_timestamp FROM agent_sheet
  UNION ALL SELECT 'call_logs', load_timestamp FROM call_log_feed
  UNION ALL SELECT 'webforms', load_timestamp FROM webform_feed
  UNION ALL SELECT 'social_media', load_timestamp FROM social_feed
)
SELECT table_name, max(load_timestamp) AS latest,
       coalesce(bool_or(load_timestamp >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 1 DAY), false) AS recent
FROM t GROUP BY table_name
