SELECT
    model,
    count(*) AS trips,
    avg(energy_kwh / distance_km) AS mean_kwh_per_km,
    sum(energy_kwh) / sum(distance_km) AS overall_kwh_per_km
FROM trip_logs JOIN vehicles USING (vehicle_id)
WHERE energy_kwh IS NOT NULL AND distance_km > 0
GROUP BY model
