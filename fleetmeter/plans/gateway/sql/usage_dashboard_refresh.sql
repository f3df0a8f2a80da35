WITH timed AS (
    SELECT DISTINCT ON (request_id) *,
        CASE WHEN regexp_full_match(request_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(request_time AS TIMESTAMP) END AS sent_at
    FROM gateway_usage
), keyed AS (
    SELECT
        unnest(['daily_usage', 'user_usage', 'hourly_dist', 'error_rate']) AS dataset,
        unnest([sent_at::DATE::VARCHAR, user_name, hour(sent_at)::VARCHAR, status_code::VARCHAR])
            AS group_key,
        prompt_tokens + completion_tokens AS tokens,
        latency_ms,
        (SELECT count(sent_at) FROM timed) AS total
    FROM timed
    WHERE sent_at IS NOT NULL
)
SELECT
    dataset,
    group_key,
    count(*) AS requests,
    sum(tokens)::BIGINT AS total_tokens,
    sum(tokens) / 10000 AS est_cost_usd,
    round(avg(latency_ms)) AS avg_latency_ms,
    (2000 * count(*) + total) // (2 * total) / 10 AS pct
FROM keyed
GROUP BY dataset, group_key, total
