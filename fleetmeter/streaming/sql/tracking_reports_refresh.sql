WITH tracked AS (
    SELECT DISTINCT request_id, epoch_ms(timestamp_ms) AS ts, status_code, total_tokens
    FROM gateway_payload
), unified AS (
    SELECT
        'external' AS source,
        provider,
        CASE WHEN regexp_full_match(
            ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        ) THEN try_cast(ts AS TIMESTAMP) END AS ts,
        NULL AS status_code,
        NULL AS total_tokens,
        CASE WHEN regexp_full_match(cost_usd, '\d{1,12}(\.\d{1,6})?')
            THEN try_cast(cost_usd AS DECIMAL(18, 6)) END AS cost
    FROM cost_ledger
    UNION ALL
    SELECT 'gateway', 'gateway', ts, status_code, total_tokens, total_tokens * 0.0001 FROM tracked
), minutes AS (
    SELECT 'minute' AS report, strftime(ts, '%Y-%m-%d %H:%M') AS period, source, provider,
        status_code, count(*) AS requests, sum(total_tokens)::BIGINT AS total_tokens,
        sum(cost)::DOUBLE AS cost
    FROM unified
    WHERE source = 'gateway'
    GROUP BY ALL
    ORDER BY period DESC NULLS LAST, status_code NULLS LAST
    LIMIT 20
)
SELECT * FROM minutes
UNION ALL
SELECT 'spend', strftime(ts, '%Y-%m-%d'), source, provider, NULL, count(*),
    sum(total_tokens)::BIGINT, sum(cost)::DOUBLE
FROM unified
GROUP BY ALL
