WITH metered AS (
    SELECT
        call_id,
        arg_max(model, seq) FILTER (model <> '') AS model,
        coalesce(arg_max(input_tokens, seq) FILTER (input_tokens <> 0), 0) AS in_tok,
        coalesce(arg_max(output_tokens, seq) FILTER (output_tokens <> 0), 0) AS out_tok
    FROM reply_chunks
    GROUP BY call_id
), prices AS (
    SELECT * FROM providers WHERE model <> ''
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY list_order) = 1
)
SELECT
    call_id,
    run_id,
    coalesce(provider, model, 'unknown') AS provider,
    model,
    coalesce(in_tok, 0) AS in_tok,
    coalesce(out_tok, 0) AS out_tok,
    coalesce(in_tok * cost_per_1k_in + out_tok * cost_per_1k_out, 0) / 1000 AS cost_usd
FROM router_calls LEFT JOIN metered USING (call_id) LEFT JOIN prices USING (model)
