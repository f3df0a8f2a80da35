WITH lists AS (
    SELECT provider, list_order, unnest(routes, recursive := true) FROM providers
), named AS (
    SELECT call_id, provider_override AS provider, [0] AS rank FROM router_calls
    UNION ALL
    SELECT call_id, provider, [1, preference, list_order]
    FROM router_calls JOIN lists USING (strategy, task) WHERE preference IS NOT NULL
    UNION ALL
    SELECT call_id, primary_provider, [2] FROM router_calls
    UNION ALL
    SELECT call_id, fallback_provider, [3] FROM router_calls
), candidates AS (
    SELECT call_id, provider, model, length(prompt) AS in_tok, min(rank) AS first_rank,
        (list_order + hour(called_at)) % 3 <> 0 AS answered
    FROM named JOIN providers USING (provider) JOIN router_calls USING (call_id)
    WHERE has_key AND (rank = [0]) = (coalesce(provider_override, '') <> '')
    GROUP BY ALL
), attempts AS (
    SELECT *, row_number() OVER in_turn AS attempt
    FROM candidates
    WINDOW in_turn AS (PARTITION BY call_id ORDER BY first_rank)
    QUALIFY sum(answered::INT) OVER in_turn = answered::INT
), prices AS (
    SELECT model, cost_per_1k_in, cost_per_1k_out FROM providers
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY list_order) = 1
)
SELECT
    call_id,
    attempt::INT AS attempt,
    provider,
    model,
    answered,
    CASE WHEN answered THEN
        round((in_tok * cost_per_1k_in + (in_tok + length(model)) * cost_per_1k_out) * 0.001, 6)
    END::DECIMAL(18, 6) AS cost_usd
FROM attempts JOIN prices USING (model)
