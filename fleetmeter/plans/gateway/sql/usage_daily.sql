WITH timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(request_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(request_time AS TIMESTAMP) END AS sent_at
    FROM gateway_usage
)
SELECT
    strftime(sent_at, '%Y-%m-%d') AS date,
    count(*) AS requests,
    sum(prompt_tokens + completion_tokens)::BIGINT AS total_tokens,
    sum(prompt_tokens + completion_tokens) / 10000 AS est_cost_usd
FROM timed
GROUP BY 1
ORDER BY 1
