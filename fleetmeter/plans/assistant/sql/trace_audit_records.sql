WITH spans AS (
    SELECT *, (started_at, span_id) AS recency, date_diff('microsecond', started_at, ended_at)
        AS took
    FROM agent_spans
)
SELECT
    trace_id,
    arg_max(metadata['user'], recency) AS user_id,
    arg_max(metadata['session'], recency) AS session_id,
    upper(regexp_replace(
        last(output_text ORDER BY recency) FILTER (span_name = 'classify'),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    )) AS route,
    arg_max(metadata['source'], recency) AS source,
    round(last(took ORDER BY recency) FILTER (parent_span_id IS NULL) * 0.000001, 2)::DOUBLE
        AS response_sec,
    coalesce(nullif(arg_max(metadata['sql'], recency), ''), 'N/A') AS sql_text,
    arg_max(metadata['model'], recency) AS model,
    arg_max(metadata['source_tables'], recency) AS source_tables,
    count(DISTINCT span_id) AS span_count
FROM spans
GROUP BY trace_id
