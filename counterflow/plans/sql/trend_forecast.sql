WITH p AS (
    SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM progress_rows
),
win AS (
    SELECT region_id, reported_at, population, started,
           (epoch_us(reported_at) - epoch_us(TIMESTAMPTZ '2022-05-31 00:00:00+00')) / 86400000000.0 AS t
    FROM p
    WHERE day BETWEEN DATE '2022-05-03' AND DATE '2022-05-31' AND started IS NOT NULL
),
fit AS (
    SELECT region_id, regr_slope(started, t) AS slope, regr_intercept(started, t) AS intercept,
           arg_max(started, reported_at) AS latest_started, arg_max(population, reported_at) AS latest_population,
           count(DISTINCT reported_at) AS times
    FROM win
    GROUP BY region_id
),
est AS (
    SELECT *, CASE WHEN slope > 0 THEN (latest_population - latest_started) / slope END AS days_left FROM fit
)
SELECT region_id, slope, intercept, latest_started, days_left,
       CAST(make_timestamp(1654084800000000 + CAST(trunc(days_left * 86400000000.0) AS BIGINT)) AS DATE) AS done_date
FROM est
WHERE times >= 2
