-- The declared rules plus the stricter set: unique staged and fact ids, accepted statuses
-- on every channel, and agent relationships for every complaint model.
WITH stg_call_logs AS (
  SELECT call_id AS complaint_id, customer_id, agent_id, complaint_category, resolution_status,
         call_start_time AS complaint_date, call_end_time AS resolution_date, 'call' AS channel, load_timestamp
  FROM call_log_feed WHERE call_id IS NOT NULL
), stg_webforms AS (
  SELECT request_id AS complaint_id, customer_id, agent_id, complaint_category, resolution_status,
         request_date AS complaint_date, resolution_date, 'webform' AS channel, load_timestamp
  FROM webform_feed WHERE request_id IS NOT NULL
), stg_social_media AS (
  SELECT complaint_id, customer_id, agent_id, complaint_category, resolution_status,
         request_date AS complaint_date, resolution_date, 'social' AS channel, load_timestamp
  FROM social_feed WHERE complaint_id IS NOT NULL
), stg_customers AS (
  SELECT customer_id, name AS customer_name, gender, date_of_birth, signup_date, lower(email) AS email,
         address, load_timestamp
  FROM customer_feed WHERE customer_id IS NOT NULL
), stg_agents AS (
  SELECT agent_id, name AS agent_name, experience AS experience_type, state, load_timestamp
  FROM agent_sheet WHERE agent_id IS NOT NULL
), fact_complaints AS (
  SELECT * FROM stg_call_logs UNION ALL SELECT * FROM stg_webforms UNION ALL SELECT * FROM stg_social_media
), dim_customers AS (
  SELECT customer_id FROM (
    SELECT customer_id, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY load_timestamp DESC NULLS LAST, customer_name DESC NULLS LAST, gender DESC NULLS LAST,
               date_of_birth DESC NULLS LAST, signup_date DESC NULLS LAST,
               lower(trim(email, ' ')) DESC NULLS LAST, address DESC NULLS LAST) AS rn
    FROM stg_customers) WHERE rn = 1
), dim_agents AS (
  SELECT agent_id FROM (
    SELECT agent_id, row_number() OVER (
      PARTITION BY agent_id
      ORDER BY load_timestamp DESC NULLS LAST, agent_name DESC NULLS LAST,
               experience_type DESC NULLS LAST, state DESC NULLS LAST) AS rn
    FROM stg_agents) WHERE rn = 1
),
live AS (
  SELECT 'stg_call_logs' AS model, 'complaint_id' AS column_name, 'not_null' AS rule,
         (SELECT count(*) FROM stg_call_logs WHERE complaint_id IS NULL) AS failures
  UNION ALL SELECT 'stg_call_logs', 'customer_id', 'not_null', (SELECT count(*) FROM stg_call_logs WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_webforms', 'complaint_id', 'not_null', (SELECT count(*) FROM stg_webforms WHERE complaint_id IS NULL)
  UNION ALL SELECT 'stg_webforms', 'customer_id', 'not_null', (SELECT count(*) FROM stg_webforms WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_social_media', 'complaint_id', 'not_null', (SELECT count(*) FROM stg_social_media WHERE complaint_id IS NULL)
  UNION ALL SELECT 'stg_social_media', 'customer_id', 'not_null', (SELECT count(*) FROM stg_social_media WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_call_logs', 'agent_id', 'not_null', (SELECT count(*) FROM stg_call_logs WHERE agent_id IS NULL)
  UNION ALL SELECT 'stg_call_logs', 'resolution_status', 'accepted_values',
            (SELECT count(DISTINCT resolution_status) FROM stg_call_logs
             WHERE resolution_status NOT IN ('Resolved', 'Backlog', 'Blocked', 'In-Progress'))
  UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_agents', 'agent_id', 'not_null', (SELECT count(*) FROM stg_agents WHERE agent_id IS NULL)
  UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'dim_customers', 'customer_id', 'unique',
            (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL
                                   GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 'dim_agents', 'agent_id', 'not_null', (SELECT count(*) FROM dim_agents WHERE agent_id IS NULL)
  UNION ALL SELECT 'dim_agents', 'agent_id', 'unique',
            (SELECT count(*) FROM (SELECT agent_id FROM dim_agents WHERE agent_id IS NOT NULL
                                   GROUP BY agent_id HAVING count(*) > 1))
  UNION ALL SELECT 'fact_complaints', 'complaint_id', 'not_null', (SELECT count(*) FROM fact_complaints WHERE complaint_id IS NULL)
  UNION ALL SELECT 'fact_complaints', 'customer_id', 'not_null', (SELECT count(*) FROM fact_complaints WHERE customer_id IS NULL)
  UNION ALL SELECT 'fact_complaints', 'customer_id', 'relationships',
            (SELECT count(*) FROM fact_complaints f WHERE f.customer_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id))
  UNION ALL SELECT 'fact_complaints', 'channel', 'accepted_values',
            (SELECT count(DISTINCT channel) FROM fact_complaints WHERE channel NOT IN ('call', 'webform', 'social'))
),
repeated AS (
  SELECT 'stg_call_logs' AS model, complaint_id FROM stg_call_logs GROUP BY complaint_id HAVING count(*) > 1
  UNION ALL SELECT 'stg_webforms', complaint_id FROM stg_webforms GROUP BY complaint_id HAVING count(*) > 1
  UNION ALL SELECT 'stg_social_media', complaint_id FROM stg_social_media GROUP BY complaint_id HAVING count(*) > 1
  UNION ALL SELECT 'fact_complaints', complaint_id FROM fact_complaints GROUP BY complaint_id HAVING count(*) > 1
),
orphan_agents AS (
  SELECT m.model, count(*) AS n FROM (
    SELECT 'stg_call_logs' AS model, agent_id FROM stg_call_logs
    UNION ALL SELECT 'stg_webforms', agent_id FROM stg_webforms
    UNION ALL SELECT 'stg_social_media', agent_id FROM stg_social_media
    UNION ALL SELECT 'fact_complaints', agent_id FROM fact_complaints) m
  WHERE m.agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_agents d WHERE d.agent_id = m.agent_id)
  GROUP BY m.model
),
models(model) AS (VALUES ('stg_call_logs'), ('stg_webforms'), ('stg_social_media'), ('fact_complaints')),
strict AS (
  SELECT m.model, 'complaint_id' AS column_name, 'unique' AS rule,
         (SELECT count(*) FROM repeated r WHERE r.model = m.model) AS failures FROM models m
  UNION ALL SELECT 'stg_customers', 'customer_id', 'unique',
            (SELECT count(*) FROM (SELECT customer_id FROM stg_customers GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 'stg_agents', 'agent_id', 'unique',
            (SELECT count(*) FROM (SELECT agent_id FROM stg_agents GROUP BY agent_id HAVING count(*) > 1))
  UNION ALL SELECT 'stg_webforms', 'resolution_status', 'accepted_values',
            (SELECT count(DISTINCT resolution_status) FROM stg_webforms
             WHERE resolution_status NOT IN ('Resolved', 'Backlog', 'Blocked', 'In-Progress'))
  UNION ALL SELECT 'stg_social_media', 'resolution_status', 'accepted_values',
            (SELECT count(DISTINCT resolution_status) FROM stg_social_media
             WHERE resolution_status NOT IN ('Resolved', 'Backlog', 'Blocked', 'In-Progress'))
  UNION ALL SELECT m.model, 'agent_id', 'relationships',
            coalesce((SELECT n FROM orphan_agents o WHERE o.model = m.model), 0) FROM models m
)
SELECT model, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM live
UNION ALL
SELECT model, column_name, rule, CAST(failures AS BIGINT), failures = 0 FROM strict
