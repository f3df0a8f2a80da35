SELECT log_id, vehicle_id, location, battery_pct, logged_at, battery_pct < 30 AS below_threshold
FROM vehicle_logs
WHERE battery_pct <= 30 AND NOT isnan(battery_pct)
