SELECT object_name AS table_name, object_column AS column_name, setting AS tag_name,
    setting_value AS tag_value, event_time AS set_at
FROM governance_log
WHERE verb = 'SET_TAG' AND object_name IS NOT NULL AND setting IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY object_name, object_column, setting ORDER BY event_time DESC, event_id DESC
) = 1
