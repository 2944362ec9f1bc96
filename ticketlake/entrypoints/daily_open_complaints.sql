-- Complaints opened, closed and still open for every day and channel.
WITH fact AS (
  SELECT call_id AS complaint_id, customer_id, agent_id, complaint_category, resolution_status,
         call_start_time AS complaint_date, call_end_time AS resolution_date, 'call' AS channel, load_timestamp
  FROM call_log_feed WHERE call_id IS NOT NULL
  UNION ALL
  SELECT request_id, customer_id, agent_id, complaint_category, resolution_status,
         request_date, resolution_date, 'webform', load_timestamp
  FROM webform_feed WHERE request_id IS NOT NULL
  UNION ALL
  SELECT complaint_id, customer_id, agent_id, complaint_category, resolution_status,
         request_date, resolution_date, 'social', load_timestamp
  FROM social_feed WHERE complaint_id IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY complaint_id, channel
    ORDER BY load_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, agent_id DESC NULLS LAST,
             complaint_category DESC NULLS LAST, resolution_status DESC NULLS LAST,
             complaint_date DESC NULLS LAST, resolution_date DESC NULLS LAST) AS rn
  FROM fact
),
current AS (
  SELECT complaint_id, customer_id, agent_id, complaint_category, resolution_status, complaint_date,
         resolution_date, channel, load_timestamp
  FROM r WHERE rn = 1
),
spans AS (
  SELECT channel, CAST(complaint_date AS DATE) AS first_day,
         CASE WHEN resolution_status = 'Resolved' THEN CAST(greatest(complaint_date, resolution_date) AS DATE) END AS last_day
  FROM current
  WHERE complaint_date IS NOT NULL AND (resolution_status IS DISTINCT FROM 'Resolved' OR resolution_date IS NOT NULL)
),
days AS (
  SELECT CAST(unnest(generate_series(min(first_day), greatest(max(first_day), max(last_day)), INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT d.day, c.channel, count(*) FILTER (WHERE s.first_day = d.day) AS opened, count(*) FILTER (WHERE s.last_day = d.day) AS closed,
       count(*) FILTER (WHERE s.first_day <= d.day AND (s.last_day IS NULL OR s.last_day > d.day)) AS open
FROM days d CROSS JOIN (VALUES ('call'), ('webform'), ('social')) c(channel) LEFT JOIN spans s ON s.channel = c.channel
GROUP BY d.day, c.channel
