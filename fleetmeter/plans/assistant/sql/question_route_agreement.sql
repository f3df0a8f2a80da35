SELECT
    route_label,
    CASE WHEN contains(upper(classifier_reply), 'DATA') THEN 'DATA' ELSE 'GENERAL' END AS route,
    count(*) AS questions,
    count(*) / sum(count(*)) OVER (PARTITION BY route_label) AS share
FROM agent_questions
GROUP BY 1, 2
