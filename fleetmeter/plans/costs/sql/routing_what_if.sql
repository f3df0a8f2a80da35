WITH preferred AS (
    SELECT * FROM (SELECT *, unnest(routes, recursive := true) FROM providers WHERE has_key)
    WHERE strategy IS NOT NULL AND preference IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY strategy, task ORDER BY preference, list_order) = 1
), calls AS (
    SELECT
        CASE WHEN task LIKE 'costfirst:%' THEN substr(task, 11) ELSE task END AS task,
        CASE WHEN regexp_full_match(in_tok, '\d{1,9}') THEN try_cast(in_tok AS INT) END AS sent,
        CASE WHEN regexp_full_match(out_tok, '\d{1,9}') THEN try_cast(out_tok AS INT) END
            AS received
    FROM cost_ledger
)
SELECT strategy, task, provider, count(*) AS calls,
    sum(sent::DOUBLE * cost_per_1k_in + received::DOUBLE * cost_per_1k_out) / 1000 AS cost_usd
FROM calls JOIN preferred USING (task)
WHERE sent IS NOT NULL AND received IS NOT NULL
GROUP BY strategy, task, provider
