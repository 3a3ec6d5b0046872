SELECT * EXCLUDE (correction_id, corrected_at, received_at)
FROM (FROM main.refund_records UNION ALL BY NAME FROM refund_corrections)
QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
