-- Per channel and category over current complaint states: counts, and whole seconds from
-- opening to resolution for resolved complaints resolved at or after opening.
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
)
SELECT channel, complaint_category, count(*) AS complaints,
       count(*) FILTER (WHERE coalesce(lower(trim(resolution_status)) IN ('resolved', 'closed'), FALSE)) AS resolved,
       count(*) FILTER (WHERE NOT coalesce(lower(trim(resolution_status)) IN ('resolved', 'closed'), FALSE)) AS open,
       count(*) FILTER (WHERE coalesce(lower(trim(resolution_status)) IN ('resolved', 'closed'), FALSE) AND resolution_date >= complaint_date) AS timed,
       CAST(coalesce(sum(date_diff('microsecond', complaint_date, resolution_date) // 1000000)
            FILTER (WHERE coalesce(lower(trim(resolution_status)) IN ('resolved', 'closed'), FALSE) AND resolution_date >= complaint_date), 0) AS BIGINT)
         AS resolution_seconds
FROM current GROUP BY channel, complaint_category
