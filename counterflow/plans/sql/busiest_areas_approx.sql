WITH per_area AS (
    SELECT area_id, count(*) AS n FROM district_counts GROUP BY area_id
)
SELECT area_id, CAST(n AS DOUBLE) AS readings_approx, n / (SELECT sum(n) FROM per_area) AS share_approx
FROM per_area
WHERE n > 0.01 * (SELECT sum(n) FROM per_area)
