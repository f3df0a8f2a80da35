WITH found AS (
    SELECT
        question_id,
        list_distinct(regexp_extract_all(summary_reply, '\d+(\.\d+)?')) AS stated,
        flatten([
            regexp_extract_all(text, '\d+(\.\d+)?')
            FOR text IN
                list_concat([question, service_text, sql_output], flatten(service_rows[:10]))
        ]) AS evidence
    FROM agent_questions
    WHERE summary_reply <> ''
)
SELECT
    question_id,
    len(stated)::INT AS figures,
    len([figure FOR figure IN stated IF NOT list_contains(evidence, figure)])::INT AS unsupported,
    list_has_all(evidence, stated) AS grounded
FROM found
