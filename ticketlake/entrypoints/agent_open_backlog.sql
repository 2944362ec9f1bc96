-- Open complaints per agent id (current states), with the agent's current roster entry.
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
roster AS (
  SELECT agent_id, agent_name, state FROM (
    SELECT agent_id, name AS agent_name, state,
           row_number() OVER (PARTITION BY agent_id
                              ORDER BY load_timestamp DESC NULLS LAST, name DESC NULLS LAST,
                                       experience DESC NULLS LAST, state DESC NULLS LAST) AS rn
    FROM agent_sheet WHERE agent_id IS NOT NULL) WHERE rn = 1
),
per_agent AS (
  SELECT agent_id,
         count(*) FILTER (WHERE channel = 'call') AS open_calls,
         count(*) FILTER (WHERE channel = 'webform') AS open_webforms,
         count(*) FILTER (WHERE channel = 'social') AS open_social,
         min(complaint_date) AS oldest_open
  FROM current
  WHERE NOT coalesce(lower(trim(resolution_status)) IN ('resolved', 'closed'), FALSE) AND agent_id IS NOT NULL
  GROUP BY agent_id
)
SELECT p.agent_id, r.agent_name, r.state, p.open_calls, p.open_webforms, p.open_social, p.oldest_open
FROM per_agent p LEFT JOIN roster r USING (agent_id)
