SELECT hour(logged_at)::INT AS hour, avg(speed_kmh) AS avg_speed_kmh, count(*) AS log_count
FROM vehicle_logs
GROUP BY 1
ORDER BY 1
