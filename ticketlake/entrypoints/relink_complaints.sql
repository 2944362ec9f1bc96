-- The full fact with damaged customer and agent ids replaced by the known ids they stand for.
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
customers AS (SELECT DISTINCT customer_id AS id FROM customer_feed WHERE customer_id IS NOT NULL),
agents AS (SELECT DISTINCT agent_id AS id FROM agent_sheet WHERE agent_id IS NOT NULL),
plain AS (SELECT lower(trim(id, ' ')) AS plain, min(id) AS id FROM customers GROUP BY 1 HAVING count(*) = 1)
SELECT complaint_id,
       CASE WHEN c.id IS NULL THEN coalesce(p.id, customer_id) ELSE customer_id END AS customer_id,
       CASE WHEN a.id IS NOT NULL THEN agent_id WHEN agent_id IN ('None', 'nan') THEN NULL
            WHEN b.id IS NOT NULL THEN b.id ELSE agent_id END AS agent_id,
       complaint_category, resolution_status, complaint_date, resolution_date, channel, load_timestamp
FROM fact
LEFT JOIN customers c ON c.id = customer_id
LEFT JOIN plain p ON p.plain = lower(trim(customer_id, ' '))
LEFT JOIN agents a ON a.id = agent_id
LEFT JOIN agents b ON b.id || '.0' = agent_id
