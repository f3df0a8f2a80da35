WITH prices AS (
    SELECT * FROM providers
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY list_order) = 1
), requests AS (
    SELECT call_id, length(prompt) AS in_tok,
        unnest((SELECT list(provider) FROM providers WHERE has_key)) AS provider
    FROM router_calls
)
SELECT call_id, requests.provider, providers.model, in_tok,
    in_tok + length(providers.model) AS out_tok,
    coalesce(in_tok * prices.cost_per_1k_in + out_tok * prices.cost_per_1k_out, 0) / 1000
        AS cost_usd
FROM requests JOIN providers USING (provider) LEFT JOIN prices USING (model)
