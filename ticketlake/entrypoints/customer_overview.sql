-- Every known customer with a summary of their current complaints.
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
customers AS (
  SELECT customer_id, arg_max(struct_pack(name, email), struct_pack(
           a := load_timestamp IS NOT NULL, load_timestamp, b := name IS NOT NULL, name, c := gender IS NOT NULL, gender,
           d := date_of_birth IS NOT NULL, date_of_birth, e := signup_date IS NOT NULL, signup_date,
           f := email IS NOT NULL, email, g := address IS NOT NULL, address)) AS latest
  FROM (SELECT * REPLACE (trim(lower(email), ' ') AS email) FROM customer_feed) WHERE customer_id IS NOT NULL GROUP BY customer_id
),
categories AS (
  SELECT customer_id, complaint_category, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, complaint_category) AS place
  FROM current WHERE complaint_category IS NOT NULL GROUP BY customer_id, complaint_category
)
SELECT c.customer_id, any_value(latest).name AS customer_name, any_value(latest).email AS email, count(f.complaint_id) AS complaints,
       count(f.complaint_id) FILTER (WHERE f.resolution_status IS DISTINCT FROM 'Resolved') AS open_complaints,
       max(f.complaint_date) AS last_complaint,
       coalesce(list_sort(list(DISTINCT f.channel) FILTER (WHERE f.channel IS NOT NULL)), []) AS channels,
       any_value(t.complaint_category) AS top_category
FROM customers c LEFT JOIN current f ON f.customer_id = c.customer_id
LEFT JOIN categories t ON t.customer_id = c.customer_id AND t.place = 1
GROUP BY c.customer_id
