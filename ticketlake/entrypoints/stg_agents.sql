-- Staged agents: rows with an agent id, name and experience renamed, text kept as typed.
SELECT agent_id, name AS agent_name, experience AS experience_type, state, load_timestamp
FROM agent_sheet
WHERE agent_id IS NOT NULL
