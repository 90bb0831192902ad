WITH inh AS (
    SELECT area_id, CAST(round_even(total / rate * 100000, 0) AS BIGINT) AS population
    FROM district_counts WHERE rate > 0
)
SELECT area_id, min(population) AS min_population, max(population) AS max_population,
       count(DISTINCT population) AS distinct_populations, count(*) AS readings
FROM inh
GROUP BY area_id
