SELECT batch_id, count(*) AS rows, min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM district_counts
WHERE batch_id IS NOT NULL
GROUP BY batch_id
