WITH reading AS (
    SELECT vehicle_id, battery_pct AS charge
    FROM vehicle_logs
    WHERE battery_pct BETWEEN 0 AND 100 AND NOT isnan(battery_pct)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY logged_at DESC, log_id DESC) = 1
), trip AS (
    SELECT *, CASE WHEN energy_kwh > 0 AND distance_km > 0 THEN energy_kwh / distance_km END AS rate
    FROM trip_logs
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY trip_date DESC, trip_id DESC) = 1
)
SELECT
    vehicle_id,
    model,
    round(charge::DECIMAL(18, 12), 1)::DOUBLE AS battery_pct,
    round(try_cast(battery_kwh * charge / 100 / rate AS DECIMAL(30, 9)), 0)::DOUBLE AS range_km,
    battery_temp_c::DOUBLE AS battery_temp_c,
    distance_km::DOUBLE AS last_trip_km,
    round(rate::DECIMAL(18, 12), 3)::DOUBLE AS efficiency_kwh_per_km
FROM vehicles LEFT JOIN reading USING (vehicle_id) LEFT JOIN trip USING (vehicle_id)
