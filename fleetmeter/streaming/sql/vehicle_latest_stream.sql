SELECT vehicle_id, log_id, logged_at, location, battery_pct, speed_kmh, temperature_c
FROM vehicle_logs
WHERE battery_pct BETWEEN 0 AND 100 AND NOT isnan(battery_pct)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY logged_at DESC, log_id DESC) = 1
