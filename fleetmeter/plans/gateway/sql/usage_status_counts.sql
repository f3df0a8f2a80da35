SELECT status_code::VARCHAR AS status_code, count(*) AS count FROM gateway_usage GROUP BY 1
