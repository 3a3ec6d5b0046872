WITH events AS (
    SELECT CAST(order_date AS DATE) AS full_date, 'order' AS kind FROM shop_orders
    UNION ALL SELECT CAST(reviewed_at AS DATE), 'review' FROM product_reviews
    UNION ALL SELECT CAST(processed_at AS DATE), 'refund' FROM refund_records
), days AS (
    SELECT CAST(unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS DATE) AS full_date
    FROM events
)
SELECT
    CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id,
    full_date,
    CAST(isodow(full_date) AS INTEGER) AS day_of_week,
    ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(full_date)] AS day_name,
    CAST(month(full_date) AS INTEGER) AS month,
    [
        'Januari', 'Februari', 'Maret', 'April', 'Mei', 'Juni',
        'Juli', 'Agustus', 'September', 'Oktober', 'November', 'Desember'
    ][month(full_date)] AS month_name,
    CAST(quarter(full_date) AS INTEGER) AS quarter,
    CAST(year(full_date) AS INTEGER) AS year,
    isodow(full_date) >= 6 AS is_weekend,
    full_date IN ('2025-01-01', '2025-01-29', '2025-03-31', '2025-04-01', '2025-05-01', '2025-05-29', '2025-06-01')
        AS is_holiday,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'review') AS review_count,
    count(*) FILTER (kind = 'refund') AS refund_count
FROM days LEFT JOIN events USING (full_date)
GROUP BY full_date
