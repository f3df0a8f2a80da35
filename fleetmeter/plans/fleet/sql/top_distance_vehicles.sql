SELECT
    row_number() OVER (ORDER BY sum(distance_km) DESC, vehicle_id)::INT AS position,
    vehicle_id,
    sum(distance_km)::DOUBLE AS total_km,
    count(*) AS trips
FROM trip_logs
WHERE distance_km IS NOT NULL
GROUP BY vehicle_id
QUALIFY position <= 10
