WITH stripped AS (
    SELECT *, regexp_replace(coalesce(sql_reply, ''),
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS reply
    FROM agent_questions
), opened AS (
    SELECT *, substr(reply, instr(reply, chr(10)) + 1) AS body FROM stripped
), closed AS (
    SELECT *, CASE WHEN contains(body, '```')
        THEN left(body, length(body) - instr(reverse(body), '```') - 2) ELSE body END AS inside
    FROM opened
), cleaned AS (
    SELECT question_id, CASE WHEN starts_with(reply, '```')
        THEN regexp_replace(inside, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
        ELSE reply END AS sql_text
    FROM closed
)
SELECT *, starts_with(upper(sql_text), 'SELECT') AS accepted FROM cleaned
