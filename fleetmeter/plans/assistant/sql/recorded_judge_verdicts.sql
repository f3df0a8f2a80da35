WITH calls AS (
    SELECT DISTINCT span_id, scorer, attempt, coalesce(error, '') != '' AS failed,
        regexp_extract(reply, '(?s)\{.*\}') AS body
    FROM judge_replies
), objects AS (
    SELECT *, CASE WHEN NOT failed AND json_valid(body) THEN body ELSE '{}' END AS object
    FROM calls
), fields AS (
    SELECT *, map_entries(object::JSON::MAP(VARCHAR, JSON)) AS entries FROM objects
), stated AS (
    SELECT *,
        [lower(trim(e.value ->> '$')) FOR e IN entries IF lower(e.key) IN ('passed', 'result')]
            AS results,
        [(e.value ->> '$') FOR e IN entries IF lower(e.key) = 'rationale'] AS rationales
    FROM fields
), verdicts AS (
    SELECT span_id, scorer, attempt, failed,
        CASE
            WHEN len(results) = 1 AND results[1] IN ('yes', 'true') THEN true
            WHEN len(results) = 1 AND results[1] IN ('no', 'false') THEN false
        END AS passed,
        CASE WHEN len(rationales) = 1 THEN rationales[1] END AS rationale
    FROM stated
), firsts AS (
    SELECT span_id, scorer, attempt, passed, rationale
    FROM verdicts
    WHERE passed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY span_id, scorer ORDER BY attempt) = 1
), counts AS (
    SELECT span_id, scorer, count(DISTINCT passed) = 2 AS disputed, count(*) AS calls,
        count(*) FILTER (failed) AS failed_calls,
        count(*) FILTER (NOT failed AND passed IS NULL) AS unreadable_calls
    FROM verdicts
    GROUP BY span_id, scorer
), due AS (
    SELECT DISTINCT span_id, unnest(['relevance', 'safety', 'transparency']) AS scorer,
        started_at::DATE AS run_date
    FROM agent_spans
    WHERE parent_span_id IS NULL AND ended_at IS NOT NULL
)
SELECT span_id, scorer, run_date, attempt, passed, rationale,
    coalesce(disputed, false) AS disputed,
    coalesce(counts.calls, 0) AS calls,
    coalesce(failed_calls, 0) AS failed_calls,
    coalesce(unreadable_calls, 0) AS unreadable_calls,
    CASE
        WHEN run_date IS NULL THEN 'stray'
        WHEN counts.calls IS NULL THEN 'not_asked'
        WHEN passed IS NULL THEN 'unjudged'
        ELSE 'judged'
    END AS status
FROM counts
LEFT JOIN firsts USING (span_id, scorer)
FULL JOIN due USING (span_id, scorer)
