WITH timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(request_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(request_time AS TIMESTAMP) END AS sent_at
    FROM gateway_usage
)
SELECT hour(sent_at)::INT AS hour, count(*) AS requests, round(avg(latency_ms)) AS avg_latency_ms
FROM timed
GROUP BY 1
ORDER BY 1
