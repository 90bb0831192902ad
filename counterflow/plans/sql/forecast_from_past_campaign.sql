WITH latest AS (
    SELECT now.region_id, now.population, now.started AS reached, past.started AS start_value
    FROM progress_rows AS now
    JOIN progress_rows AS past ON now.region_id = past.region_id
        AND CAST(timezone('UTC', now.reported_at) AS DATE) = DATE '2022-05-31'
        AND CAST(timezone('UTC', past.reported_at) AS DATE) = DATE '2022-05-31' - 28
    QUALIFY row_number() OVER (PARTITION BY now.region_id ORDER BY now.reported_at DESC, past.reported_at DESC) = 1
),
unfinished AS (
    SELECT region_id, reached / population AS share,
           (population - reached) * 28 // NULLIF(reached - start_value, 0) AS linear_days
    FROM latest
    WHERE reached < population
),
spans AS (
    SELECT u.region_id, u.share, u.linear_days, h.region_id AS past_id,
           min(CAST(timezone('UTC', reported_at) AS DATE)) FILTER (started / population >= share) AS first_day,
           min(CAST(timezone('UTC', reported_at) AS DATE)) FILTER (started >= population) AS done_day
    FROM unfinished AS u, progress_history AS h
    WHERE started IS NOT NULL AND population > 0
    GROUP BY ALL
    HAVING first_day IS NOT NULL
),
taken AS (
    SELECT region_id, share, linear_days, count(*) AS comparable, count(done_day) AS finished,
           list_sort(list(done_day - first_day) FILTER (done_day IS NOT NULL)) AS days
    FROM spans
    GROUP BY ALL
)
SELECT region_id, share, comparable, finished, days[(comparable + 3) // 4] AS fast_days, days[(comparable + 1) // 2] AS typical_days,
       days[(comparable * 3 + 3) // 4] AS slow_days,
       CAST(DATE '2022-06-01' + CAST(days[(comparable + 1) // 2] AS INTEGER) AS DATE) AS typical_date, linear_days
FROM taken
