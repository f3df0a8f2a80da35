WITH stripped AS (
    SELECT *, regexp_replace(coalesce(sql_reply, ''),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS reply
    FROM agent_questions
), opened AS (
    SELECT *, substr(reply, instr(reply, chr(10)) + 1) AS body FROM stripped
), closed AS (
    SELECT *, CASE WHEN contains(body, '```')
        THEN left(body, length(body) - instr(reverse(body), '```') - 2) ELSE body END AS inside
    FROM opened
), cleaned AS (
    SELECT question_id, CASE WHEN starts_with(reply, '```')
        THEN regexp_replace(inside, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        ELSE reply END AS sql_text
    FROM closed
), result_rows AS (
    SELECT question_id, service_columns, line, service_rows[line] AS cells
    FROM (SELECT *, unnest(range(1, least(len(service_rows), 10) + 1)) AS line
          FROM agent_questions WHERE len(service_rows) > 0)
), pairs AS (
    SELECT question_id, line, place, service_columns[place] AS name, cells[place] AS value
    FROM (SELECT *, unnest(range(1, len(service_columns) + 1)) AS place FROM result_rows)
    WHERE place <= len(cells)
), members AS (
    SELECT question_id, line, min(place) AS first_place,
        to_json(name)::VARCHAR || ':'
            || last(coalesce(to_json(value)::VARCHAR, 'null') ORDER BY place) AS member
    FROM pairs WHERE name IS NOT NULL
    GROUP BY question_id, line, name
), records AS (
    SELECT question_id, line,
        '{' || coalesce(string_agg(member, ',' ORDER BY first_place), '') || '}' AS record
    FROM result_rows LEFT JOIN members USING (question_id, line)
    GROUP BY question_id, line
), contexts AS (
    SELECT question_id, count(*)::INT AS rows_used,
        string_agg(record, chr(10) ORDER BY line) AS context
    FROM records
    GROUP BY question_id
), sourced AS (
    SELECT
        *,
        coalesce(nullif(service_text, ''), context) AS shown,
        CASE
            WHEN coalesce(service_error, '') = '' AND shown IS NOT NULL THEN 'service'
            WHEN sql_output <> '' AND starts_with(upper(sql_text), 'SELECT') THEN 'direct_sql'
            ELSE 'model'
        END AS source
    FROM agent_questions JOIN cleaned USING (question_id) LEFT JOIN contexts USING (question_id)
)
SELECT
    question_id,
    source,
    CASE source
        WHEN 'service' THEN coalesce(nullif(summary_reply, ''), substr(shown, 1, 300))
        WHEN 'direct_sql' THEN coalesce(nullif(summary_reply, ''), sql_output)
        ELSE coalesce(nullif(plain_reply, ''), 'no answer')
    END AS answer,
    CASE source WHEN 'service' THEN service_sql WHEN 'direct_sql' THEN sql_text END AS sql_text
FROM sourced
