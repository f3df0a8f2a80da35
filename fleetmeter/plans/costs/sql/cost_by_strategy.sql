SELECT
    CASE WHEN task LIKE 'costfirst:%' THEN 'cost-first' ELSE 'default' END AS routing_strategy,
    sum(CASE WHEN regexp_full_match(cost_usd, '\d{1,12}(\.\d{1,6})?')
        THEN try_cast(cost_usd AS DECIMAL(18, 6)) END)::DOUBLE AS total_cost,
    count(*) AS requests
FROM cost_ledger
GROUP BY 1
