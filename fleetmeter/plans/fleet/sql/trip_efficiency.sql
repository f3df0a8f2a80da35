SELECT
    trip_id, vehicle_id, trip_date, model, model_year, battery_kwh, drivetrain,
    CASE WHEN distance_km > 0 THEN energy_kwh / distance_km END AS kwh_per_km,
    kwh_per_km * 1000 AS wh_per_km
FROM trip_logs JOIN vehicles USING (vehicle_id)
