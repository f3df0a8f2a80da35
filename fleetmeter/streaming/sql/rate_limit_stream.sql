SELECT
    client_user_id,
    date_trunc('minute', epoch_ms(timestamp_ms)) AS minute_start,
    count(DISTINCT request_id) AS requests,
    least(requests, 100) AS allowed,
    greatest(requests - 100, 0) AS rejected
FROM gateway_payload
WHERE client_user_id IS NOT NULL AND timestamp_ms IS NOT NULL
GROUP BY 1, 2
