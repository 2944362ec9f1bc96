-- Agent dimension: newest staged row per agent id, ties to the greatest remaining columns.
WITH r AS (
  SELECT agent_id, name AS agent_name, experience AS experience_type, state, load_timestamp,
         row_number() OVER (
           PARTITION BY agent_id
           ORDER BY load_timestamp DESC NULLS LAST, name DESC NULLS LAST,
                    experience DESC NULLS LAST, state DESC NULLS LAST) AS rn
  FROM agent_sheet WHERE agent_id IS NOT NULL
)
SELECT agent_id, agent_name, experience_type, state, load_timestamp AS last_load_ts
FROM r WHERE rn = 1
