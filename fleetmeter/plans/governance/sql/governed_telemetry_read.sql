WITH RECURSIVE acting(caller, principal) AS (
    SELECT name, name
    FROM unnest(['admin@fleet.example', 'reader@fleet.example', 'analyst@fleet.example']) t(name)
    UNION
    SELECT caller, setting FROM acting JOIN governance_log USING (principal)
    WHERE verb = 'ADD_MEMBER'
), readers AS (
    SELECT caller, caller IN (SELECT caller FROM acting WHERE principal = 'admins') AS is_admin
    FROM acting JOIN governance_log USING (principal)
    WHERE verb = 'GRANT'
    GROUP BY caller
    HAVING bool_or(setting = 'USE CATALOG' AND object_name = 'prod')
        AND bool_or(setting = 'USE SCHEMA' AND object_name = 'prod.fleet')
        AND bool_or(
            setting = 'SELECT' AND object_name IN ('prod', 'prod.fleet', 'prod.fleet.vehicle_logs'))
), attached AS (
    SELECT
        last(verb ORDER BY event_time, event_id)
            FILTER (verb IN ('SET_ROW_FILTER', 'DROP_ROW_FILTER')) = 'SET_ROW_FILTER' AS filtered,
        last(verb ORDER BY event_time, event_id)
            FILTER (verb IN ('SET_MASK', 'DROP_MASK') AND object_column = 'vehicle_id')
            = 'SET_MASK' AS masked
    FROM governance_log
    WHERE object_name = 'prod.fleet.vehicle_logs'
)
SELECT
    caller,
    log_id,
    CASE WHEN (SELECT masked FROM attached) AND NOT is_admin THEN 'VH-***' ELSE vehicle_id END
        AS vehicle_id,
    location,
    battery_pct
FROM (SELECT *, unnest((SELECT list(readers) FROM readers), recursive := true) FROM vehicle_logs)
WHERE is_admin OR location = '東京' OR (SELECT filtered FROM attached) IS NOT TRUE
