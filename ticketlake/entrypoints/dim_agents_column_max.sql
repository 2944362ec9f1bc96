-- Older agent dimension: each column's maximum per agent id, taken independently.
SELECT agent_id, max(name) AS agent_name, max(experience) AS experience_type, max(state) AS state,
       max(load_timestamp) AS last_load_ts
FROM agent_sheet WHERE agent_id IS NOT NULL
GROUP BY agent_id
