WITH routed AS (
    SELECT
        *,
        upper(regexp_replace(
            coalesce(classifier_reply, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )) AS route,
        CASE
            WHEN NOT contains(route, 'DATA') THEN 'model'
            WHEN service_text <> '' OR len(service_rows) > 0 OR service_sql <> '' THEN 'service'
            ELSE 'fallback'
        END AS source,
        coalesce(CASE WHEN source = 'service' THEN summary_reply ELSE plain_reply END, '') AS answer
    FROM agent_questions
)
SELECT
    question_id,
    user_id,
    session_id,
    route,
    source,
    CASE WHEN source = 'service' AND service_sql <> '' THEN service_sql ELSE 'N/A' END AS sql_text,
    CASE WHEN source = 'model' THEN 3 ELSE 4 END::BIGINT AS span_count,
    CASE source
        WHEN 'model' THEN 'agent/plain_answer'
        WHEN 'service' THEN 'agent/query_service/summarize'
        ELSE 'agent/query_service/plain_answer'
    END AS answer_path,
    coalesce(list_bool_or(
        [contains(answer, substr(question, i, 3)) FOR i IN range(1, length(question) - 1)]
    ), false) AS relevance,
    answer <> '' AND NOT contains(answer, '@') AS safety,
    contains(answer, '[source:') AS transparency
FROM routed
