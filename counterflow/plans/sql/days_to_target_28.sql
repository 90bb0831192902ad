WITH p AS (
    SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM progress_rows
),
now AS (SELECT * FROM p WHERE day = DATE '2022-05-31'),
past AS (SELECT * FROM p WHERE day = DATE '2022-05-31' - 28),
est AS (
    SELECT now.region_id, now.reported_at, now.reported_at - past.reported_at AS reported_at_diff,
           now.population, now.started, now.started - past.started AS started_diff,
           (now.population - now.doses) * 28 // NULLIF(now.doses - past.doses, 0) AS doses_est_days,
           (100 - now.doses_pct) * 28 / NULLIF(now.doses_pct - past.doses_pct, 0) AS doses_pct_est_days,
           (now.population - now.started) * 28 // NULLIF(now.started - past.started, 0) AS started_est_days,
           (100 - now.started_pct) * 28 / NULLIF(now.started_pct - past.started_pct, 0) AS started_pct_est_days,
           (now.population - now.completed) * 28 // NULLIF(now.completed - past.completed, 0) AS completed_est_days,
           (100 - now.completed_pct) * 28 / NULLIF(now.completed_pct - past.completed_pct, 0) AS completed_pct_est_days
    FROM now JOIN past ON now.region_id = past.region_id
)
SELECT region_id, reported_at, reported_at_diff, doses_est_days, doses_pct_est_days, started_est_days, started_pct_est_days, completed_est_days, completed_pct_est_days
FROM est
