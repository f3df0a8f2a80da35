SELECT
    user_name,
    count(*) AS request_count,
    sum(prompt_tokens + completion_tokens)::BIGINT AS total_tokens,
    round(avg(latency_ms)) AS avg_latency_ms
FROM gateway_usage
GROUP BY user_name
ORDER BY total_tokens DESC
