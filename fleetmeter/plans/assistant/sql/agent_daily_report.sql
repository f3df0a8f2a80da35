SELECT
    started_at::DATE AS run_date,
    metadata['source'] AS source,
    count(*) AS runs,
    count(*) FILTER (span_status = 'ERROR') AS errors,
    count(DISTINCT metadata['user']) AS users,
    avg(date_diff('microsecond', started_at, ended_at)) / 1e6 AS avg_response_sec
FROM (SELECT DISTINCT ON (span_id) * FROM agent_spans WHERE parent_span_id IS NULL)
GROUP BY 1, 2
