WITH requests AS (
    SELECT DISTINCT request_id, client_user_id, timestamp_ms, status_code,
        date_trunc('minute', epoch_ms(timestamp_ms)) AS minute_start
    FROM gateway_payload
), numbered AS (
    SELECT *, CASE WHEN client_user_id IS NOT NULL AND minute_start IS NOT NULL THEN row_number()
        OVER (PARTITION BY client_user_id, minute_start ORDER BY timestamp_ms, request_id)
    END AS call_number
    FROM requests
)
SELECT
    request_id, client_user_id, minute_start, call_number,
    coalesce(call_number > 100, false) AS limited,
    CASE WHEN call_number > 100 THEN 429 ELSE status_code END AS status_code
FROM numbered
