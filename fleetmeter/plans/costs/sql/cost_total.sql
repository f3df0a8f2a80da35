WITH costs AS (
    SELECT
        CASE WHEN regexp_full_match(cost_usd, '\d{1,12}(\.\d{1,6})?')
            THEN try_cast(cost_usd AS DECIMAL(18, 6)) END AS cost
    FROM cost_ledger
)
SELECT round(sum(cost), 4)::DOUBLE AS total_cost_usd, count(*) AS total_requests FROM costs
