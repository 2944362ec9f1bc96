-- Accepted-values rule on staged call statuses: values outside the list and their counts.
SELECT resolution_status, count(*) AS n
FROM call_log_feed
WHERE call_id IS NOT NULL AND resolution_status IS NOT NULL
  AND resolution_status NOT IN ('Resolved', 'Backlog', 'Blocked', 'In-Progress')
GROUP BY resolution_status
