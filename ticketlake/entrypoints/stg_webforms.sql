-- Staged web-form requests in the complaint shape, channel 'webform'.
SELECT request_id AS complaint_id, customer_id, agent_id, complaint_category, resolution_status,
       request_date AS complaint_date, resolution_date, 'webform' AS channel, load_timestamp
FROM webform_feed
WHERE request_id IS NOT NULL
