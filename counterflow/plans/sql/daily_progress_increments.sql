WITH p AS (
    SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM progress_rows
),
daily AS (
    SELECT * FROM p
    QUALIFY row_number() OVER (PARTITION BY region_id, day ORDER BY reported_at DESC) = 1
)
SELECT l.region_id, l.day, l.doses - e.doses AS doses_inc, l.started - e.started AS started_inc,
       l.completed - e.completed AS completed_inc
FROM daily AS l
JOIN daily AS e ON l.region_id = e.region_id AND l.day = e.day + 1
