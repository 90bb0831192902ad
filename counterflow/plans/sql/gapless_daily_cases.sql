-- The closest non-decreasing series in closed form: for each day, the greatest over all starts up to it of the least
-- mean over all ends from it on.
WITH daily AS (
    SELECT area_id, CAST(observed_at AS DATE) AS day, max(total) AS total
    FROM district_counts
    WHERE rate > 0 AND total IS NOT NULL AND area_id IS NOT NULL AND observed_at IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER w AS n, sum(total) OVER w AS so_far
    FROM daily
    WINDOW w AS (PARTITION BY area_id ORDER BY day)
),
least_means AS (
    SELECT s.area_id, s.n AS start, e.n, min((e.so_far - s.so_far + s.total) / (e.n - s.n + 1))
           OVER (PARTITION BY s.area_id, s.n ORDER BY e.n DESC) AS least
    FROM numbered AS s
    JOIN numbered AS e ON s.area_id = e.area_id AND s.n <= e.n
),
corrected AS (
    SELECT d.area_id, d.day, d.total, m.level, lead(d.day) OVER w AS next_day, lead(m.level) OVER w AS next_level
    FROM numbered AS d
    JOIN (SELECT area_id, n, max(least) AS level FROM least_means GROUP BY ALL) AS m USING (area_id, n)
    WINDOW w AS (PARTITION BY d.area_id ORDER BY d.day)
),
steps AS (
    SELECT *, unnest(range(1, next_day - day + 1)) AS step
    FROM corrected
    WHERE next_day IS NOT NULL
)
SELECT s.area_id, CAST(s.day + CAST(s.step AS INTEGER) AS DATE) AS day, d.total AS reported_total,
       round(s.level + (s.next_level - s.level) * s.step / (s.next_day - s.day), 6) AS corrected_total,
       round((s.next_level - s.level) / (s.next_day - s.day), 6) AS new_cases
FROM steps AS s
LEFT JOIN daily AS d ON d.area_id = s.area_id AND d.day = s.day + CAST(s.step AS INTEGER)
