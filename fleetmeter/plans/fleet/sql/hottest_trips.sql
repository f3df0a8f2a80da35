SELECT row_number() OVER (ORDER BY battery_temp_c DESC, trip_id)::INT AS position, *
FROM (SELECT DISTINCT trip_id, vehicle_id, trip_date, battery_temp_c FROM trip_logs)
WHERE battery_temp_c IS NOT NULL
QUALIFY position <= 10
