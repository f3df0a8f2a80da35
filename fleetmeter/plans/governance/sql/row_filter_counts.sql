SELECT 'admins' AS audience, location, count(*) AS cnt FROM vehicle_logs GROUP BY location
UNION ALL
SELECT 'others', location, count(*) FROM vehicle_logs WHERE location = '東京' GROUP BY location
