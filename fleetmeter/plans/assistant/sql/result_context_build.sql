WITH result_rows AS (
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
)
SELECT * FROM contexts
