WITH RECURSIVE acting(user_name, principal) AS (
    SELECT principal, principal FROM governance_log WHERE contains(principal, '@')
    UNION
    SELECT user_name, setting FROM acting JOIN governance_log USING (principal)
    WHERE verb = 'ADD_MEMBER'
), held AS (
    SELECT DISTINCT user_name, setting AS privilege, object_name
    FROM acting JOIN governance_log USING (principal) WHERE verb = 'GRANT'
), created AS (
    SELECT DISTINCT object_name AS table_name, split_part(object_name, '.', 1) AS catalog_name,
        catalog_name || '.' || split_part(object_name, '.', 2) AS schema_name
    FROM governance_log WHERE verb = 'CREATE_TABLE' AND len(string_split(object_name, '.')) = 3
), levels AS (
    SELECT *, unnest([table_name, schema_name, catalog_name]) AS object_name,
        unnest([1, 2, 3]) AS level
    FROM created
)
SELECT s.user_name, table_name, ['table', 'schema', 'catalog'][min(level)] AS select_level
FROM levels
JOIN held AS s ON s.privilege = 'SELECT' AND s.object_name = levels.object_name
JOIN held AS c
    ON c.privilege = 'USE CATALOG' AND c.object_name = catalog_name AND c.user_name = s.user_name
JOIN held AS u
    ON u.privilege = 'USE SCHEMA' AND u.object_name = schema_name AND u.user_name = s.user_name
GROUP BY s.user_name, table_name
