SELECT 'model' AS scope, model, count(*) AS trips, avg(distance_km) AS avg_distance_km
FROM trip_logs JOIN vehicles USING (vehicle_id)
GROUP BY model
UNION ALL
SELECT 'fleet', NULL, count(*), avg(distance_km) FROM trip_logs
