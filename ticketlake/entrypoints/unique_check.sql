-- Uniqueness rule on the full fact's complaint ids: repeated ids and their counts.
WITH f AS (
  SELECT call_id AS complaint_id FROM call_log_feed WHERE call_id IS NOT NULL
  UNION ALL SELECT request_id FROM webform_feed WHERE request_id IS NOT NULL
  UNION ALL SELECT complaint_id FROM social_feed WHERE complaint_id IS NOT NULL
)
SELECT complaint_id, count(*) AS n FROM f GROUP BY complaint_id HAVING count(*) > 1
