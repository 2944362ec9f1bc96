-- Complaint rows that break a rule, with the names of the rules.
WITH complaints AS (
  SELECT call_id AS complaint_id, customer_id, agent_id, complaint_category, resolution_status,
         call_start_time AS complaint_date, call_end_time AS resolution_date, 'call' AS channel, load_timestamp
  FROM call_log_feed
  UNION ALL
  SELECT request_id, customer_id, agent_id, complaint_category, resolution_status,
         request_date, resolution_date, 'webform', load_timestamp
  FROM webform_feed
  UNION ALL
  SELECT complaint_id, customer_id, agent_id, complaint_category, resolution_status,
         request_date, resolution_date, 'social', load_timestamp
  FROM social_feed
),
marked AS (
  SELECT complaint_id, customer_id, agent_id, complaint_category, resolution_status, complaint_date, resolution_date, channel, load_timestamp,
         list_filter([
           CASE WHEN channel = 'call' AND agent_id IS NULL THEN 'agent_id not_null' END,
           CASE WHEN complaint_id IS NULL THEN 'complaint_id not_null' END,
           CASE WHEN customer_id IS NULL THEN 'customer_id not_null' END,
           CASE WHEN customer_id IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM customer_feed f WHERE f.customer_id = complaints.customer_id) THEN 'customer_id relationships' END,
           CASE WHEN channel = 'call' AND resolution_status NOT IN ('Resolved', 'Backlog', 'Blocked', 'In-Progress')
             THEN 'resolution_status accepted_values' END], lambda x: x IS NOT NULL) AS broken_rules
  FROM complaints
)
SELECT * FROM marked WHERE len(broken_rules) > 0
