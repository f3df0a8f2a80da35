SELECT
    question_id,
    upper(regexp_replace(coalesce(classifier_reply, ''),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        AS route,
    contains(route, 'DATA') AS data_route
FROM agent_questions
