WITH named AS (
    SELECT
        unnest(['vehicle', 'model']) AS scope,
        unnest([vehicle_id, model]) AS name,
        energy_kwh / distance_km AS ratio
    FROM trip_logs JOIN vehicles USING (vehicle_id)
    WHERE energy_kwh IS NOT NULL AND distance_km > 0
)
SELECT
    scope,
    row_number() OVER (PARTITION BY scope ORDER BY round(avg(ratio), 9), name)::INT AS position,
    name,
    avg(ratio) AS kwh_per_km,
    count(*) AS trips
FROM named
WHERE name IS NOT NULL
GROUP BY scope, name
QUALIFY position <= 10
