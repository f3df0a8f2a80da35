SELECT * FROM vehicle_logs ORDER BY received_at DESC, log_id DESC LIMIT 10
