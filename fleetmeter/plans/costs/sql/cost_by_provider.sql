WITH costs AS (
    SELECT
        provider,
        CASE WHEN regexp_full_match(in_tok, '\d{1,9}') THEN try_cast(in_tok AS INT) END AS in_tok,
        CASE WHEN regexp_full_match(out_tok, '\d{1,9}') THEN try_cast(out_tok AS INT) END
            AS out_tok,
        CASE WHEN regexp_full_match(cost_usd, '\d{1,12}(\.\d{1,6})?')
            THEN try_cast(cost_usd AS DECIMAL(18, 6)) END AS cost
    FROM cost_ledger
)
SELECT provider, round(sum(cost), 4)::DOUBLE AS total_cost,
    sum(in_tok)::BIGINT AS total_input_tokens, sum(out_tok)::BIGINT AS total_output_tokens
FROM costs
GROUP BY provider
ORDER BY total_cost DESC
