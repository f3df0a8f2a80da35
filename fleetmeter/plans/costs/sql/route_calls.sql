WITH lists AS (
    SELECT provider, list_order, unnest(routes, recursive := true) FROM providers
), candidates AS (
    SELECT call_id, provider_override AS provider, 'override' AS reason, [0] AS rank
    FROM router_calls
    UNION ALL
    SELECT call_id, provider, 'task', [1, preference, list_order]
    FROM router_calls JOIN lists USING (strategy, task) WHERE preference IS NOT NULL
    UNION ALL
    SELECT call_id, primary_provider, 'primary', [2] FROM router_calls
    UNION ALL
    SELECT call_id, fallback_provider, 'fallback', [3] FROM router_calls
), chosen AS (
    SELECT call_id, provider, model, reason
    FROM candidates JOIN providers USING (provider) JOIN router_calls USING (call_id)
    WHERE has_key AND (reason = 'override') = (coalesce(provider_override, '') <> '')
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY rank) = 1
)
SELECT call_id, provider, model, coalesce(reason, 'none') AS reason
FROM router_calls LEFT JOIN chosen USING (call_id)
