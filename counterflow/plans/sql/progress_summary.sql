WITH p AS (
    SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM progress_rows
),
now AS (SELECT * FROM p WHERE day = DATE '2022-05-31'),
past AS (SELECT * FROM p WHERE day = DATE '2022-05-31' - 28),
pair AS (
    SELECT now.region_id, now.region_name, now.population,
           now.doses, past.doses AS past_doses, now.started, past.started AS past_started,
           now.completed, past.completed AS past_completed
    FROM now JOIN past ON now.region_id = past.region_id
    QUALIFY row_number() OVER (PARTITION BY now.region_id ORDER BY now.reported_at DESC, past.reported_at DESC) = 1
)
SELECT region_id, 'doses' AS measure, population, doses AS reached, population - doses AS remaining, past_doses AS start_value, doses - past_doses AS gain, (doses - past_doses) / 28.0 AS gain_per_day, (population - doses) * 28 // NULLIF(doses - past_doses, 0) AS days_left, CAST(DATE '2022-06-01' + CAST((population - doses) * 28 // NULLIF(doses - past_doses, 0) AS INTEGER) AS DATE) AS done_date FROM pair
UNION ALL
SELECT region_id, 'started' AS measure, population, started AS reached, population - started AS remaining, past_started AS start_value, started - past_started AS gain, (started - past_started) / 28.0 AS gain_per_day, (population - started) * 28 // NULLIF(started - past_started, 0) AS days_left, CAST(DATE '2022-06-01' + CAST((population - started) * 28 // NULLIF(started - past_started, 0) AS INTEGER) AS DATE) AS done_date FROM pair
UNION ALL
SELECT region_id, 'completed' AS measure, population, completed AS reached, population - completed AS remaining, past_completed AS start_value, completed - past_completed AS gain, (completed - past_completed) / 28.0 AS gain_per_day, (population - completed) * 28 // NULLIF(completed - past_completed, 0) AS days_left, CAST(DATE '2022-06-01' + CAST((population - completed) * 28 // NULLIF(completed - past_completed, 0) AS INTEGER) AS DATE) AS done_date FROM pair
