SELECT * FROM (SELECT * EXCLUDE (received_at) FROM vehicle_logs) WHERE COLUMNS(*) IS NOT NULL
