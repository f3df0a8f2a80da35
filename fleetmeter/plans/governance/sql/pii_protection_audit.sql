WITH tagged AS (
    SELECT object_name, object_column, last(setting_value ORDER BY event_time, event_id) AS pii_kind
    FROM governance_log WHERE verb = 'SET_TAG' AND setting = 'pii'
    GROUP BY 1, 2
), masks AS (
    SELECT object_name, object_column, last(verb ORDER BY event_time, event_id) AS mask_verb
    FROM governance_log WHERE verb IN ('SET_MASK', 'DROP_MASK')
    GROUP BY 1, 2
), filters AS (
    SELECT object_name, last(verb ORDER BY event_time, event_id) AS filter_verb
    FROM governance_log WHERE verb IN ('SET_ROW_FILTER', 'DROP_ROW_FILTER')
    GROUP BY 1
)
SELECT object_name AS table_name, object_column AS column_name, pii_kind,
    coalesce(mask_verb = 'SET_MASK', false) AS masked,
    coalesce(filter_verb = 'SET_ROW_FILTER', false) AS row_filtered
FROM tagged
LEFT JOIN masks USING (object_name, object_column)
LEFT JOIN filters USING (object_name)
WHERE object_name IS NOT NULL AND object_column IS NOT NULL
