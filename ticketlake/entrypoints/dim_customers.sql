-- Customer dimension: newest staged row per customer id, ties to the greatest remaining
-- columns (NULLs lowest), with the e-mail trimmed of spaces and lower-cased.
WITH s AS (
  SELECT customer_id, name AS customer_name, gender, date_of_birth, signup_date,
         lower(trim(lower(email), ' ')) AS email, address, load_timestamp
  FROM customer_feed WHERE customer_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY load_timestamp DESC NULLS LAST, customer_name DESC NULLS LAST, gender DESC NULLS LAST,
             date_of_birth DESC NULLS LAST, signup_date DESC NULLS LAST, email DESC NULLS LAST,
             address DESC NULLS LAST) AS rn
  FROM s
)
SELECT customer_id, customer_name, gender, date_of_birth, signup_date, email, address,
       load_timestamp AS last_load_ts
FROM r WHERE rn = 1
