SELECT
    call_id,
    CASE WHEN fits THEN coalesce(array_to_string(list_reverse(characters)[:500], ''), '') END
        AS reply,
    CASE WHEN fits THEN length(prompt) END AS in_tok,
    CASE WHEN fits THEN least(length(prompt), 500) END AS out_tok,
    CASE WHEN NOT fits THEN substr('too long: ' || prompt, 1, 200) END AS error
FROM (
    SELECT *, length(prompt) <= 2000 AS fits, regexp_extract_all(prompt, '(?s).') AS characters
    FROM router_calls
)
