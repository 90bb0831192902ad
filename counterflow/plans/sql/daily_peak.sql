WITH inh AS (
    SELECT area_name, total, rate, area_id, observed_at, batch_id,
           CAST(round_even(total / rate * 100000, 0) AS BIGINT) AS population,
           CAST(observed_at AS DATE) AS day
    FROM district_counts
    WHERE rate > 0
),
daily AS (
    SELECT max(total) AS total, max(rate) AS rate, max(population) AS population, area_name, area_id, day
    FROM inh
    GROUP BY area_name, area_id, day
)
SELECT * FROM daily
