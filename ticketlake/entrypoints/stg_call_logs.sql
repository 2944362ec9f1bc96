-- Staged calls in the complaint shape, channel 'call'.
SELECT call_id AS complaint_id, customer_id, agent_id, complaint_category, resolution_status,
       call_start_time AS complaint_date, call_end_time AS resolution_date,
       'call' AS channel, load_timestamp
FROM call_log_feed
WHERE call_id IS NOT NULL
