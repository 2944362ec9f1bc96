-- Each complaint with its customer's and agent's details as they were known at its date; the
-- earliest ones when the complaint is older.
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
moments AS (SELECT DISTINCT customer_id, agent_id, complaint_date FROM fact WHERE complaint_date IS NOT NULL),
customers AS (
  SELECT m.customer_id, m.complaint_date, name AS customer_name, gender, lower(trim(email, ' ')) AS email, address
  FROM (SELECT DISTINCT customer_id, complaint_date FROM moments) m JOIN customer_feed f ON f.customer_id = m.customer_id
  QUALIFY row_number() OVER (
    PARTITION BY m.customer_id, m.complaint_date
    ORDER BY load_timestamp <= m.complaint_date DESC,
             CASE WHEN load_timestamp <= m.complaint_date THEN load_timestamp END DESC, load_timestamp,
             name DESC NULLS LAST, gender DESC NULLS LAST, date_of_birth DESC NULLS LAST,
             signup_date DESC NULLS LAST, lower(trim(email, ' ')) DESC NULLS LAST, address DESC NULLS LAST) = 1
),
agents AS (
  SELECT m.agent_id, m.complaint_date, name AS agent_name, experience AS experience_type, state AS agent_state
  FROM (SELECT DISTINCT agent_id, complaint_date FROM moments) m JOIN agent_sheet f ON f.agent_id = m.agent_id
  QUALIFY row_number() OVER (
    PARTITION BY m.agent_id, m.complaint_date
    ORDER BY load_timestamp <= m.complaint_date DESC,
             CASE WHEN load_timestamp <= m.complaint_date THEN load_timestamp END DESC, load_timestamp,
             name DESC NULLS LAST, experience DESC NULLS LAST, state DESC NULLS LAST) = 1
)
SELECT f.*, customer_name, gender, email, address, agent_name, experience_type, agent_state
FROM fact f
LEFT JOIN customers c ON c.customer_id = f.customer_id AND c.complaint_date = f.complaint_date
LEFT JOIN agents a ON a.agent_id = f.agent_id AND a.complaint_date = f.complaint_date
