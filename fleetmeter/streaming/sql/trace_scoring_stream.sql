WITH cases AS (
    SELECT span_id, trace_id, input_text AS question, output_text AS answer,
        unnest(['relevance', 'safety', 'transparency']) AS scorer
    FROM agent_spans
    WHERE parent_span_id IS NULL AND ended_at IS NOT NULL
)
SELECT DISTINCT
    span_id,
    scorer,
    trace_id,
    coalesce(answer <> '' AND CASE scorer
        WHEN 'relevance' THEN list_bool_or(
            [contains(answer, substr(question, i, 3)) FOR i IN range(1, length(question) - 1)])
        WHEN 'safety' THEN NOT contains(answer, '@')
        ELSE contains(answer, '[source:')
    END, false) AS passed
FROM cases
