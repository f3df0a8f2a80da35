WITH parsed AS (
    SELECT
        CASE WHEN regexp_full_match(ts,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(ts AS TIMESTAMP) END AS ts,
        nullif(task, '') AS task,
        nullif(provider, '') AS provider,
        nullif(model, '') AS model,
        CASE WHEN regexp_full_match(in_tok, '\d{1,9}') THEN try_cast(in_tok AS INT) END AS in_tok,
        CASE WHEN regexp_full_match(out_tok, '\d{1,9}') THEN try_cast(out_tok AS INT) END
            AS out_tok,
        CASE WHEN regexp_full_match(cost_usd, '\d{1,12}(\.\d{1,6})?')
            THEN try_cast(cost_usd AS DECIMAL(18, 6)) END AS cost_usd
    FROM cost_ledger
), costs AS (
    SELECT * FROM parsed
    WHERE ts IS NOT NULL AND in_tok IS NOT NULL AND out_tok IS NOT NULL AND cost_usd IS NOT NULL
)
SELECT * FROM costs
