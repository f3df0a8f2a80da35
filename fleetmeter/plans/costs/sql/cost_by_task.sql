SELECT
    task,
    provider,
    sum(CASE WHEN regexp_full_match(cost_usd, '\d{1,12}(\.\d{1,6})?')
        THEN try_cast(cost_usd AS DECIMAL(18, 6)) END)::DOUBLE AS cost
FROM cost_ledger
GROUP BY task, provider
ORDER BY cost DESC
