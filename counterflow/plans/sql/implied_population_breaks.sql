WITH usable AS (
    SELECT * FROM district_counts WHERE rate > 0.05 AND total > 0
),
daily AS (
    SELECT area_id, CAST(observed_at AS DATE) AS day,
           max(total * 100000 / (rate + 0.05)) AS population_low,
           min(total * 100000 / (rate - 0.05)) AS population_high
    FROM usable
    GROUP BY area_id, CAST(observed_at AS DATE)
),
compared AS (
    SELECT area_id, day, population_low, population_high,
           lag(day) OVER (PARTITION BY area_id ORDER BY day) AS previous_day,
           lag(population_low) OVER (PARTITION BY area_id ORDER BY day) AS previous_low,
           lag(population_high) OVER (PARTITION BY area_id ORDER BY day) AS previous_high
    FROM daily
)
SELECT * FROM compared
WHERE previous_day IS NOT NULL AND (population_low > previous_high OR population_high < previous_low)
