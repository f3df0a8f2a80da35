-- Tokyo is nine hours ahead of UTC, so 08:00 there on the next day is 23:00 UTC on the same date.
WITH valid AS (
    SELECT DISTINCT *, (logged_at + INTERVAL 9 HOUR)::DATE AS log_date
    FROM vehicle_logs
    WHERE battery_pct BETWEEN 0 AND 100 AND NOT isnan(battery_pct)
)
SELECT
    log_date,
    location,
    count(*) AS readings,
    avg(battery_pct) AS avg_battery,
    count(*) FILTER (received_at >= log_date + INTERVAL 23 HOUR) AS late_readings
FROM valid
GROUP BY log_date, location
