WITH RECURSIVE acting(caller, principal) AS (
    SELECT name, name
    FROM unnest(['admin@fleet.example', 'reader@fleet.example', 'analyst@fleet.example']) t(name)
    UNION
    SELECT caller, setting FROM acting JOIN governance_log USING (principal)
    WHERE verb = 'ADD_MEMBER'
), readers AS (
    SELECT caller, name,
        caller IN (SELECT caller FROM acting WHERE principal = 'admins') AS is_admin
    FROM acting JOIN governance_log USING (principal),
        unnest(['prod.fleet.vehicle_logs', 'prod.fleet.trip_logs', 'prod.fleet.vehicles']) t(name)
    WHERE verb = 'GRANT'
    GROUP BY caller, name
    HAVING bool_or(setting = 'USE CATALOG' AND object_name = 'prod')
        AND bool_or(setting = 'USE SCHEMA' AND object_name = 'prod.fleet')
        AND bool_or(setting = 'SELECT' AND object_name IN ('prod', 'prod.fleet', name))
), attached AS (
    SELECT object_name,
        CASE WHEN verb LIKE '%MASK' THEN 'mask ' || object_column ELSE 'filter' END AS policy
    FROM governance_log
    WHERE verb IN ('SET_ROW_FILTER', 'DROP_ROW_FILTER', 'SET_MASK', 'DROP_MASK')
    GROUP BY ALL
    HAVING last(verb ORDER BY event_time, event_id) LIKE 'SET%'
), views AS (
    SELECT caller, name, list(coalesce(CASE WHEN NOT is_admin THEN policy END, '')) AS applied
    FROM readers LEFT JOIN attached ON object_name = name
    GROUP BY ALL
), seen_readings AS (
    SELECT caller,
        if('mask vehicle_id' IN applied, 'VH-***', vehicle_id) AS vehicle_id,
        if('mask location' IN applied, 'VH-***', location) AS place,
        if('mask battery_pct' IN applied, NULL, battery_pct) AS battery_pct,
        if('mask speed_kmh' IN applied, NULL, speed_kmh) AS speed_kmh
    FROM vehicle_logs, views
    WHERE name = 'prod.fleet.vehicle_logs' AND (location = '東京' OR 'filter' NOT IN applied)
), seen_trips AS (
    SELECT caller,
        if('mask vehicle_id' IN applied, 'VH-***', vehicle_id) AS vehicle_id,
        if('mask distance_km' IN applied, NULL, distance_km) AS distance_km
    FROM trip_logs, views
    WHERE name = 'prod.fleet.trip_logs' AND 'filter' NOT IN applied
), seen_vehicles AS (
    SELECT caller,
        if('mask vehicle_id' IN applied, 'VH-***', vehicle_id) AS vehicle_id,
        if('mask model' IN applied, 'VH-***', model) AS model
    FROM vehicles, views
    WHERE name = 'prod.fleet.vehicles' AND 'filter' NOT IN applied
)
SELECT caller, 'battery_by_location' AS report, place AS group_key, count(*) AS row_count,
    round((avg(battery_pct) FILTER (isfinite(battery_pct)))::DECIMAL(30, 10), 1)::DOUBLE
        AS mean_value
FROM seen_readings GROUP BY ALL
UNION ALL
SELECT caller, 'speed_by_vehicle', vehicle_id, count(*), avg(speed_kmh)
FROM seen_readings GROUP BY ALL
UNION ALL
SELECT caller, 'distance_by_model', model, count(*), avg(distance_km)
FROM seen_trips JOIN seen_vehicles USING (caller, vehicle_id) GROUP BY ALL
