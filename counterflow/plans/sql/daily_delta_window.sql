WITH inh AS (
    SELECT area_name, total, rate, area_id, observed_at, batch_id,
           CAST(round_even(total / rate * 100000, 0) AS BIGINT) AS population,
           CAST(observed_at AS DATE) AS day
    FROM district_counts
    WHERE rate > 0
),
by_code AS (
    SELECT area_id, day, max(total) AS total, max(rate) AS rate, max(population) AS population,
           arg_max(area_name, observed_at) AS area_name
    FROM inh
    GROUP BY area_id, day
),
code_deltas AS (
    SELECT l.area_id, l.area_name, l.day, l.total - e.total AS total_diff, l.rate - e.rate AS rate_diff, l.population
    FROM by_code AS l
    JOIN by_code AS e ON l.area_id = e.area_id AND l.day = e.day + 1
)
SELECT * FROM code_deltas
