WITH sides AS (
    SELECT request_id, unnest(['request', 'response']) AS side,
        unnest([request_text, response_text]) AS text
    FROM gateway_payload
)
SELECT DISTINCT
    request_id,
    side,
    len(regexp_extract_all(text, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+'))::INT
        AS emails,
    len(regexp_extract_all(text, '0[0-9]{1,3}-[0-9]{2,4}-[0-9]{4}'))::INT AS phones,
    len(regexp_extract_all(text, '[Gg][Rr][Ii][Mm][Vv][Ee][Xx]|ドクラマ'))::INT AS blocked_terms
FROM sides
WHERE emails + phones + blocked_terms > 0
