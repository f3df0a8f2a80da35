WITH days AS (
    SELECT trip_date, sum((battery_temp_c * 10)::INT) / (10 * count(*)) AS avg_temp_c,
        count(*) AS trips
    FROM trip_logs
    WHERE battery_temp_c IS NOT NULL
    GROUP BY trip_date
)
SELECT row_number() OVER (ORDER BY avg_temp_c DESC, trip_date)::INT AS position, *
FROM days
QUALIFY position <= 10
