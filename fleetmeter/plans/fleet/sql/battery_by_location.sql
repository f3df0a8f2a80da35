SELECT
    location,
    round((avg(battery_pct) FILTER (isfinite(battery_pct)))::DECIMAL(30, 10), 1)::DOUBLE
        AS avg_battery,
    count(*) AS log_count
FROM vehicle_logs
GROUP BY location
ORDER BY avg_battery
