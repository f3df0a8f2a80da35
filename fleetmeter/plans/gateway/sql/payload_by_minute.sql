SELECT
    strftime(epoch_ms(timestamp_ms), '%Y-%m-%d %H:%M') AS time_bucket,
    status_code,
    count(*) AS request_count,
    sum(total_tokens)::BIGINT AS total_tokens
FROM gateway_payload
GROUP BY 1, 2
ORDER BY 1 DESC NULLS LAST, 2 NULLS LAST
LIMIT 20
