WITH p AS (
    SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM progress_rows
),
daily AS (
    SELECT * FROM p
    QUALIFY row_number() OVER (PARTITION BY region_id, day ORDER BY reported_at DESC) = 1
),
valid AS (SELECT region_id, day, started FROM daily WHERE started IS NOT NULL)
SELECT d.region_id, d.day AS report_day,
       d.started + (d.started - b.started) * 7 / 28 AS predicted_started,
       a.started AS actual_started,
       a.started - (d.started + (d.started - b.started) * 7 / 28) AS error
FROM valid AS d
JOIN valid AS b ON b.region_id = d.region_id AND b.day = d.day - 28
JOIN valid AS a ON a.region_id = d.region_id AND a.day = d.day + 7
WHERE d.day BETWEEN DATE '2022-02-01' AND DATE '2022-05-24'
