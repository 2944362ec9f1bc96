-- Versions of a customer's details: equal successive states are one version.
WITH staged AS (
  SELECT customer_id, name AS customer_name, gender, date_of_birth, signup_date, lower(trim(email)) AS email, address, load_timestamp
  FROM customer_feed WHERE customer_id IS NOT NULL
),
states AS (
  SELECT * FROM staged QUALIFY row_number() OVER (
    PARTITION BY customer_id, load_timestamp
    ORDER BY customer_name DESC NULLS LAST, gender DESC NULLS LAST, date_of_birth DESC NULLS LAST,
             signup_date DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST) = 1
),
changed AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY customer_id ORDER BY load_timestamp NULLS FIRST)
  QUALIFY row_number() OVER w = 1
       OR lag(customer_name) OVER w IS DISTINCT FROM customer_name OR lag(gender) OVER w IS DISTINCT FROM gender
       OR lag(date_of_birth) OVER w IS DISTINCT FROM date_of_birth OR lag(signup_date) OVER w IS DISTINCT FROM signup_date
       OR lag(email) OVER w IS DISTINCT FROM email OR lag(address) OVER w IS DISTINCT FROM address
)
SELECT customer_id, customer_name, gender, date_of_birth, signup_date, email, address, load_timestamp AS valid_from,
       lead(load_timestamp) OVER (PARTITION BY customer_id ORDER BY load_timestamp NULLS FIRST) AS valid_to
FROM changed
