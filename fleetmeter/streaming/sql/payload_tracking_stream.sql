SELECT DISTINCT
    request_id, client_user_id, epoch_ms(timestamp_ms) AS request_time,
    epoch_ms(timestamp_ms)::DATE AS request_date, status_code, total_tokens
FROM gateway_payload
