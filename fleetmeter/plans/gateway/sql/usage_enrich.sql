WITH timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(request_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(request_time AS TIMESTAMP) END AS sent_at
    FROM gateway_usage
)
SELECT
    request_id, request_time, strftime(sent_at, '%Y-%m-%d') AS date, hour(sent_at)::INT AS hour,
    user_name, model, prompt_tokens + completion_tokens AS total_tokens, status_code, latency_ms
FROM timed
