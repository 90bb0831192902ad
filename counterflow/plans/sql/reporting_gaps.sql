WITH days AS (
    SELECT DISTINCT area_id, CAST(observed_at AS DATE) AS day FROM district_counts
),
steps AS (
    SELECT area_id, day, lag(day) OVER (PARTITION BY area_id ORDER BY day) AS previous FROM days
)
SELECT area_id, CAST(generate_series AS DATE) AS missing_day
FROM steps, generate_series(CAST(previous + 1 AS TIMESTAMP), CAST(day - 1 AS TIMESTAMP), INTERVAL 1 DAY)
WHERE day - previous > 1
