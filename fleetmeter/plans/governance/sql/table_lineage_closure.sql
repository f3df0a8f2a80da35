WITH RECURSIVE direct AS (
    SELECT DISTINCT object_name AS table_name, setting AS upstream_table
    FROM governance_log WHERE verb = 'READS_FROM' AND object_name <> setting
), reached(table_name, upstream_table, hops) USING KEY (table_name, upstream_table) AS (
    SELECT table_name, upstream_table, 1 FROM direct
    UNION ALL
    SELECT DISTINCT reached.table_name, direct.upstream_table, reached.hops + 1
    FROM reached
    JOIN direct ON direct.table_name = reached.upstream_table
    ANTI JOIN recurring.reached AS known
        ON known.table_name = reached.table_name AND known.upstream_table = direct.upstream_table
)
SELECT *, EXISTS (
    SELECT 1 FROM governance_log
    WHERE verb = 'SET_TAG' AND setting = 'pii' AND object_name = upstream_table
) AS upstream_has_pii
FROM reached
WHERE table_name <> upstream_table
