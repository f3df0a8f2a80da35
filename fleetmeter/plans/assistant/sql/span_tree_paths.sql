WITH RECURSIVE spans AS (
    SELECT DISTINCT span_id, trace_id, parent_span_id, span_name FROM agent_spans
), placed AS (
    SELECT span_id, trace_id, span_id AS root_span_id, 0 AS depth, span_name AS path
    FROM spans WHERE parent_span_id IS NULL
    UNION ALL
    SELECT spans.span_id, spans.trace_id, root_span_id, depth + 1, path || '/' || span_name
    FROM placed JOIN spans ON spans.parent_span_id = placed.span_id
        AND spans.trace_id = placed.trace_id
)
SELECT span_id, trace_id, root_span_id, depth, path
FROM spans LEFT JOIN placed USING (span_id, trace_id)
