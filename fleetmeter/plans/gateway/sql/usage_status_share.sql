WITH counts AS (
    SELECT status_code, count(*) AS n, sum(count(*)) OVER () AS total FROM gateway_usage GROUP BY 1
)
SELECT status_code::VARCHAR AS status_code, n AS count, (2000 * n + total) // (2 * total) / 10
    AS pct
FROM counts
