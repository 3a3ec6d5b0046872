SELECT * EXCLUDE (correction_id, corrected_at, received_at)
FROM (FROM main.customers UNION ALL BY NAME FROM customer_corrections)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
