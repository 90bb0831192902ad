WITH ordered AS (
    SELECT area_id, observed_at, total,
           lag(observed_at) OVER (PARTITION BY area_id ORDER BY observed_at) AS previous_at,
           lag(total) OVER (PARTITION BY area_id ORDER BY observed_at) AS previous_total
    FROM district_counts
)
SELECT area_id, observed_at, previous_at, previous_total, total, previous_total - total AS "drop"
FROM ordered
WHERE total < previous_total
