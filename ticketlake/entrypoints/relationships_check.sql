-- Relationship rule: fact rows whose non-null customer id has no customer dimension row.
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
customer_keys AS (SELECT DISTINCT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
SELECT f.* FROM fact f
WHERE f.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_keys c WHERE c.customer_id = f.customer_id)
