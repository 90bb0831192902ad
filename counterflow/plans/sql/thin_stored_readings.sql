WITH readings AS (
    SELECT *, CAST(observed_at AS DATE) AS day, coalesce(rate > 0, false) AS counted,
           CASE WHEN rate > 0 THEN CAST(round_even(total / rate * 100000, 0) AS BIGINT) END AS population
    FROM district_counts
)
SELECT area_name, total, rate, area_id, observed_at, batch_id
FROM readings
QUALIFY row_number() OVER (PARTITION BY area_id, area_name, day ORDER BY observed_at) = 1
    OR row_number() OVER (PARTITION BY area_id, area_name, day ORDER BY observed_at DESC) = 1
    OR counted AND (
        row_number() OVER (PARTITION BY area_id, area_name, day, counted ORDER BY observed_at DESC) = 1
        OR row_number() OVER (PARTITION BY area_id, area_name, day, counted ORDER BY total DESC NULLS LAST, observed_at) = 1
        OR row_number() OVER (PARTITION BY area_id, area_name, day, counted ORDER BY rate DESC NULLS LAST, observed_at) = 1
        OR row_number() OVER (PARTITION BY area_id, area_name, day, counted ORDER BY population DESC NULLS LAST, observed_at) = 1)
