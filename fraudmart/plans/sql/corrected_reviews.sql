SELECT * EXCLUDE (correction_id, corrected_at, received_at)
FROM (FROM main.product_reviews UNION ALL BY NAME FROM review_corrections)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
