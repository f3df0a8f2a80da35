WITH requests AS (
    SELECT DISTINCT ON (request_id) *, coalesce(total_tokens, 0) AS tokens FROM gateway_payload
), members AS (
    SELECT
        unnest(['team', 'project', 'workspace', 'sku']) AS dimension,
        unnest([custom_tags['team'], custom_tags['project'], workspace, sku]) AS member,
        tokens
    FROM requests
)
SELECT dimension, member, count(*) AS requests, sum(tokens)::BIGINT AS total_tokens,
    sum(tokens) / 10000 AS cost_usd
FROM members
GROUP BY dimension, member
UNION ALL
SELECT 'total', NULL, count(*), coalesce(sum(tokens), 0)::BIGINT, coalesce(sum(tokens), 0) / 10000
FROM requests
