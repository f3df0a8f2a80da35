WITH routed AS (
    SELECT
        *,
        upper(regexp_replace(
            coalesce(classifier_reply, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )) AS route,
        CASE
            WHEN NOT contains(route, 'DATA') THEN NULL
            WHEN service_text <> '' THEN 'text'
            WHEN len(service_rows) > 0 THEN 'rows'
            WHEN service_sql <> '' THEN 'sql'
        END AS context_kind
    FROM agent_questions
)
SELECT
    question_id,
    route,
    CASE WHEN context_kind IS NOT NULL THEN 'service'
        WHEN contains(route, 'DATA') THEN 'fallback' ELSE 'model' END AS source,
    context_kind,
    CASE WHEN context_kind IS NOT NULL THEN summary_reply ELSE plain_reply END AS answer,
    CASE WHEN context_kind IS NOT NULL AND service_sql <> '' THEN service_sql ELSE 'N/A' END
        AS sql_text
FROM routed
