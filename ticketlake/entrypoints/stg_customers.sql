-- Staged customers: rows with a customer id, name renamed, e-mail lower-cased only.
SELECT customer_id, name AS customer_name, gender, date_of_birth, signup_date,
       lower(email) AS email, address, load_timestamp
FROM customer_feed
WHERE customer_id IS NOT NULL
