WITH timed AS (
    SELECT
        CASE WHEN regexp_full_match(ts,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(ts AS TIMESTAMP) END AS ts,
        task, provider, model, in_tok, out_tok, cost_usd
    FROM cost_ledger
)
SELECT
    row_number() OVER (
        ORDER BY ts DESC, task NULLS FIRST, provider NULLS FIRST, model NULLS FIRST,
            in_tok NULLS FIRST, out_tok NULLS FIRST, cost_usd NULLS FIRST
    )::INT AS position,
    *
FROM timed
WHERE ts IS NOT NULL
QUALIFY position <= 20
