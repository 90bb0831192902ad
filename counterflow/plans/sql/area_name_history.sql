SELECT area_id, area_name, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       count(*) AS readings
FROM district_counts
GROUP BY area_id, area_name
