WITH u AS (
    SELECT DISTINCT request_id, prompt_tokens + completion_tokens AS usage_tokens FROM gateway_usage
), p AS (
    SELECT DISTINCT request_id, total_tokens AS payload_tokens FROM gateway_payload
)
SELECT
    coalesce(u.request_id, p.request_id) AS request_id,
    CASE
        WHEN p.request_id IS NULL THEN 'usage_only'
        WHEN u.request_id IS NULL THEN 'payload_only'
        WHEN usage_tokens <> payload_tokens THEN 'tokens_differ'
    END AS finding,
    usage_tokens,
    payload_tokens
FROM u FULL JOIN p ON u.request_id = p.request_id
WHERE finding IS NOT NULL
