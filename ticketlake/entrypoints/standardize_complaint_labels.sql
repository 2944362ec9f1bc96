-- The full fact with one spelling per category and status, whatever their case, spaces and hyphens.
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
labels AS (
  SELECT 'category' AS kind, complaint_category AS label FROM fact
  UNION ALL SELECT 'status', resolution_status FROM fact
),
counted AS (
  SELECT kind, label, lower(replace(replace(label, ' ', ''), '-', '')) AS plain, count(*) AS n
  FROM labels WHERE label IS NOT NULL GROUP BY ALL
),
usual AS (
  SELECT kind, plain, label AS standard FROM counted
  QUALIFY row_number() OVER (PARTITION BY kind, plain ORDER BY n DESC, label) = 1
),
standards AS (
  SELECT kind, plain, CASE WHEN kind = 'category' THEN standard
                           WHEN plain = 'resolved' THEN 'Resolved' WHEN plain = 'backlog' THEN 'Backlog'
                           WHEN plain = 'blocked' THEN 'Blocked' WHEN plain = 'inprogress' THEN 'In-Progress'
                           ELSE standard END AS standard
  FROM usual
)
SELECT complaint_id, customer_id, agent_id, c.standard AS complaint_category, s.standard AS resolution_status,
       complaint_date, resolution_date, channel, load_timestamp
FROM fact
LEFT JOIN standards c ON c.kind = 'category' AND c.plain = lower(replace(replace(complaint_category, ' ', ''), '-', ''))
LEFT JOIN standards s ON s.kind = 'status' AND s.plain = lower(replace(replace(resolution_status, ' ', ''), '-', ''))
