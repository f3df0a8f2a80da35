WITH RECURSIVE acting(caller, principal) AS (
    SELECT name, name FROM unnest(['privacy@fleet.example', 'reader@fleet.example']) t(name)
    UNION
    SELECT caller, setting FROM acting JOIN governance_log USING (principal)
    WHERE verb = 'ADD_MEMBER'
), callers AS (
    SELECT caller, CASE WHEN NOT bool_or(principal = 'pii_readers') THEN (
        SELECT list(object_column) FROM governance_log
        WHERE verb = 'SET_TAG' AND setting = 'pii' AND object_name = 'prod.fleet.vehicle_logs'
    ) END AS hidden
    FROM acting
    GROUP BY caller
)
SELECT
    caller,
    if(list_contains(hidden, 'log_id'), NULL, log_id) AS log_id,
    if(list_contains(hidden, 'vehicle_id'), NULL, vehicle_id) AS vehicle_id,
    if(list_contains(hidden, 'location'), NULL, location) AS location,
    if(list_contains(hidden, 'battery_pct'), NULL, battery_pct) AS battery_pct,
    if(list_contains(hidden, 'speed_kmh'), NULL, speed_kmh) AS speed_kmh
FROM (SELECT *, unnest((SELECT list(callers) FROM callers), recursive := true) FROM vehicle_logs)
