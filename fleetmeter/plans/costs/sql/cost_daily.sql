SELECT
    CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN try_cast(ts AS TIMESTAMP) END::DATE AS date,
    sum(CASE WHEN regexp_full_match(cost_usd, '\d{1,12}(\.\d{1,6})?')
        THEN try_cast(cost_usd AS DECIMAL(18, 6)) END)::DOUBLE AS daily_cost,
    count(*) AS requests
FROM cost_ledger
GROUP BY 1
ORDER BY 1
