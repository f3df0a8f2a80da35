SELECT
    'external' AS source,
    provider,
    CASE WHEN regexp_full_match(cost_usd, '\d{1,12}(\.\d{1,6})?')
        THEN try_cast(cost_usd AS DECIMAL(18, 6)) END::DOUBLE AS cost,
    CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN try_cast(ts AS TIMESTAMP) END AS ts
FROM cost_ledger
UNION ALL
SELECT 'gateway', 'gateway', total_tokens / 10000, date_trunc('second', epoch_ms(timestamp_ms))
FROM gateway_payload
ORDER BY ts DESC
