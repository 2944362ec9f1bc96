-- Star query: each fact row with its customer's and agent's current attributes.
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
dim_customers AS (
  SELECT customer_id, customer_name, gender, email FROM (
    SELECT customer_id, name AS customer_name, gender, lower(trim(lower(email), ' ')) AS email,
           row_number() OVER (
             PARTITION BY customer_id
             ORDER BY load_timestamp DESC NULLS LAST, name DESC NULLS LAST, gender DESC NULLS LAST,
                      date_of_birth DESC NULLS LAST, signup_date DESC NULLS LAST,
                      lower(trim(lower(email), ' ')) DESC NULLS LAST, address DESC NULLS LAST) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1
),
dim_agents AS (
  SELECT agent_id, agent_name, state FROM (
    SELECT agent_id, name AS agent_name, state,
           row_number() OVER (
             PARTITION BY agent_id
             ORDER BY load_timestamp DESC NULLS LAST, name DESC NULLS LAST,
                      experience DESC NULLS LAST, state DESC NULLS LAST) AS rn
    FROM agent_sheet WHERE agent_id IS NOT NULL) WHERE rn = 1
)
SELECT f.complaint_id, f.customer_id, f.agent_id, f.complaint_category, f.resolution_status,
       f.complaint_date, f.resolution_date, f.channel, f.load_timestamp,
       c.customer_name, c.gender, c.email, a.agent_name, a.state AS agent_state
FROM fact f
LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
LEFT JOIN dim_agents a ON a.agent_id = f.agent_id
