SELECT
    trip_date,
    count(*) AS trips,
    avg(battery_temp_c) AS avg_temp_c,
    max(battery_temp_c)::DOUBLE AS max_temp_c
FROM trip_logs
GROUP BY trip_date
ORDER BY trip_date
