SELECT location, round(avg(battery_pct)::DECIMAL(18, 10), 1)::DOUBLE AS avg_battery,
    count(*) AS log_count
FROM vehicle_logs
WHERE battery_pct BETWEEN 0 AND 100 AND NOT isnan(battery_pct)
GROUP BY location
