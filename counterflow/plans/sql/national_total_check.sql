WITH p AS (
    SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM progress_rows
),
daily AS (
    SELECT * FROM p
    QUALIFY row_number() OVER (PARTITION BY region_id, day ORDER BY reported_at DESC) = 1
)
SELECT day,
       max(CASE WHEN region_id = 10 THEN started END) AS national_started,
       CAST(sum(CASE WHEN region_id <> 10 THEN started END) AS BIGINT) AS regions_started,
       count(CASE WHEN region_id <> 10 THEN 1 END) AS regions,
       max(CASE WHEN region_id = 10 THEN started END) - CAST(sum(CASE WHEN region_id <> 10 THEN started END) AS BIGINT) AS gap
FROM daily
GROUP BY day
HAVING bool_or(region_id = 10)
