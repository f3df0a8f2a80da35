SELECT count(*) AS trips, avg(distance_km) AS avg_distance_km FROM trip_logs
