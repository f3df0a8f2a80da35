SELECT 'admins' AS audience, vehicle_id, count(*) AS cnt FROM vehicle_logs GROUP BY vehicle_id
UNION ALL
SELECT 'others', 'VH-***', count(*) FROM vehicle_logs HAVING count(*) > 0
