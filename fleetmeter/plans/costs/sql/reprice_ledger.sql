WITH entries AS (
    SELECT provider, model, list_order, cost_per_1k_in, cost_per_1k_out
    FROM providers WHERE provider <> 'orvanel'
    UNION ALL
    SELECT provider, 'wrenlet-0', list_order, 0, 0 FROM providers WHERE provider = 'orvanel'
), prices AS (
    SELECT * FROM entries WHERE model <> ''
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY list_order) = 1
), calls AS (
    SELECT
        model,
        CASE WHEN regexp_full_match(in_tok, '\d{1,9}') THEN try_cast(in_tok AS INT) END AS sent,
        CASE WHEN regexp_full_match(out_tok, '\d{1,9}') THEN try_cast(out_tok AS INT) END
            AS received
    FROM cost_ledger
)
SELECT
    coalesce(prices.provider, nullif(model, ''), 'unknown') AS provider,
    count(*) AS calls,
    sum(sent)::BIGINT AS in_tok,
    sum(received)::BIGINT AS out_tok,
    coalesce(sum(sent::DOUBLE * cost_per_1k_in + received::DOUBLE * cost_per_1k_out), 0) / 1000
        AS cost_usd
FROM calls LEFT JOIN prices USING (model)
WHERE sent IS NOT NULL AND received IS NOT NULL
GROUP BY 1
