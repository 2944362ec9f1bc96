-- Replaying the daily cycle over the span: ids touched after the first day keep their single
-- newest row; ids whose rows all carry first-day stamps keep all those rows.
WITH staged AS (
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
first_day AS (SELECT min(CAST(load_timestamp AS DATE)) AS d FROM staged),
later AS (SELECT * FROM staged WHERE CAST(load_timestamp AS DATE) > (SELECT d FROM first_day))
SELECT complaint_id, customer_id, agent_id, complaint_category, resolution_status, complaint_date, resolution_date, channel, load_timestamp FROM (SELECT *, row_number() OVER (
    PARTITION BY complaint_id
    ORDER BY load_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, agent_id DESC NULLS LAST,
             complaint_category DESC NULLS LAST, resolution_status DESC NULLS LAST,
             complaint_date DESC NULLS LAST, resolution_date DESC NULLS LAST, channel DESC NULLS LAST) AS rn FROM later) WHERE rn = 1
UNION ALL
SELECT complaint_id, customer_id, agent_id, complaint_category, resolution_status, complaint_date, resolution_date, channel, load_timestamp FROM staged s
WHERE CAST(load_timestamp AS DATE) = (SELECT d FROM first_day)
  AND NOT EXISTS (SELECT 1 FROM later l WHERE l.complaint_id = s.complaint_id)
