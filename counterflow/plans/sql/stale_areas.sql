SELECT area_id, max(observed_at) AS last_seen,
       (epoch_us(TIMESTAMP '2022-05-31 12:00:00') - epoch_us(max(observed_at))) / 3600000000.0 AS hours_since
FROM district_counts
GROUP BY area_id
HAVING max(observed_at) < TIMESTAMP '2022-05-31 12:00:00' - INTERVAL 24 HOUR
