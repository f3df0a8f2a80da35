SELECT
    'vehicles' AS table_name,
    count(*) AS row_count,
    count(DISTINCT vehicle_id) AS vehicle_count,
    count(*) - (SELECT count(*) FROM vehicles WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows
FROM vehicles
UNION ALL
SELECT
    'trip_logs',
    count(*),
    count(DISTINCT vehicle_id),
    count(*) - (SELECT count(*) FROM trip_logs WHERE COLUMNS(*) IS NOT NULL)
FROM trip_logs
