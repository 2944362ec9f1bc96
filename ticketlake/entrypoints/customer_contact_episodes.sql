-- Complaints of a customer at most seven days apart, over all channels, as one episode.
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
marked AS (
  SELECT *, CASE WHEN complaint_date - lag(complaint_date) OVER w > INTERVAL 168 HOURS THEN 1 ELSE 0 END AS starts
  FROM current WHERE customer_id IS NOT NULL AND complaint_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY complaint_date)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY complaint_date) AS episode FROM marked
)
SELECT customer_id, min(complaint_date) AS first_complaint, max(complaint_date) AS last_complaint,
       count(*) AS complaints, list_sort(list(DISTINCT channel)) AS channels
FROM numbered GROUP BY customer_id, episode
