-- Staged social-media complaints in the complaint shape, channel 'social'.
SELECT complaint_id, customer_id, agent_id, complaint_category, resolution_status,
       request_date AS complaint_date, resolution_date, 'social' AS channel, load_timestamp
FROM social_feed
WHERE complaint_id IS NOT NULL
