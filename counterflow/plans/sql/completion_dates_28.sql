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
),
done AS (
    SELECT *,
           CASE WHEN abs(doses_est_days) < 3000000 THEN 1654084800000000 + CAST(trunc(doses_est_days * 86400000000.0) AS BIGINT) END AS d_doses,
           CASE WHEN abs(doses_pct_est_days) < 3000000 THEN 1654084800000000 + CAST(trunc(doses_pct_est_days * 86400000000.0) AS BIGINT) END AS d_doses_pct,
           CASE WHEN abs(started_est_days) < 3000000 THEN 1654084800000000 + CAST(trunc(started_est_days * 86400000000.0) AS BIGINT) END AS d_started,
           CASE WHEN abs(started_pct_est_days) < 3000000 THEN 1654084800000000 + CAST(trunc(started_pct_est_days * 86400000000.0) AS BIGINT) END AS d_started_pct,
           CASE WHEN abs(completed_est_days) < 3000000 THEN 1654084800000000 + CAST(trunc(completed_est_days * 86400000000.0) AS BIGINT) END AS d_completed,
           CASE WHEN abs(completed_pct_est_days) < 3000000 THEN 1654084800000000 + CAST(trunc(completed_pct_est_days * 86400000000.0) AS BIGINT) END AS d_completed_pct
    FROM est
)
SELECT region_id, reported_at, reported_at_diff,
       CASE WHEN d_doses BETWEEN -62135596800000000 AND 253402300799999999 THEN timezone('UTC', make_timestamp(CAST(floor(d_doses / 1000000.0) AS BIGINT) * 1000000)) END AS doses_est_date,
       CASE WHEN d_doses_pct BETWEEN -62135596800000000 AND 253402300799999999 THEN timezone('UTC', make_timestamp(CAST(floor(d_doses_pct / 1000000.0) AS BIGINT) * 1000000)) END AS doses_pct_est_date,
       CASE WHEN d_started BETWEEN -62135596800000000 AND 253402300799999999 THEN timezone('UTC', make_timestamp(CAST(floor(d_started / 1000000.0) AS BIGINT) * 1000000)) END AS started_est_date,
       CASE WHEN d_started_pct BETWEEN -62135596800000000 AND 253402300799999999 THEN timezone('UTC', make_timestamp(CAST(floor(d_started_pct / 1000000.0) AS BIGINT) * 1000000)) END AS started_pct_est_date,
       CASE WHEN d_completed BETWEEN -62135596800000000 AND 253402300799999999 THEN timezone('UTC', make_timestamp(CAST(floor(d_completed / 1000000.0) AS BIGINT) * 1000000)) END AS completed_est_date,
       CASE WHEN d_completed_pct BETWEEN -62135596800000000 AND 253402300799999999 THEN timezone('UTC', make_timestamp(CAST(floor(d_completed_pct / 1000000.0) AS BIGINT) * 1000000)) END AS completed_pct_est_date
FROM done
