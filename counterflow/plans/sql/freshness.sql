WITH p AS (
    SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM progress_rows
)
SELECT region_id,
       bool_or(day = DATE '2022-05-31') AS has_now,
       bool_or(day = DATE '2022-05-24') AS has_7,
       bool_or(day = DATE '2022-05-03') AS has_28,
       bool_or(day = DATE '2022-05-31') AND bool_or(day = DATE '2022-05-24') AS fresh_7,
       bool_or(day = DATE '2022-05-31') AND bool_or(day = DATE '2022-05-03') AS fresh_28
FROM p
GROUP BY region_id
