-- Built customers not yet stored, with the first violation.
SELECT c.*, CASE WHEN length(c.customer_id) > 50 OR length(c.country) > 100 THEN 'too_long' END AS violation
FROM ({customers_from_kept}) c
WHERE c.customer_id NOT IN (SELECT customer_id FROM loaded_customers)
