SELECT strftime(logged_at, '%Y-%m') AS month, count(*) AS log_count
FROM vehicle_logs
GROUP BY 1
ORDER BY 1
