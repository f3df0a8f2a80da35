WITH requests AS (
    SELECT DISTINCT
        request_id,
        custom_tags['team'] AS team,
        epoch_ms(timestamp_ms)::DATE AS day,
        coalesce(total_tokens, 0) AS tokens
    FROM gateway_payload
), days AS (
    SELECT team, day, sum(tokens) AS tokens FROM requests
    WHERE team IS NOT NULL AND day IS NOT NULL
    GROUP BY team, day
), periods AS (
    SELECT DISTINCT team, min(day) OVER () AS first_day,
        max(day) OVER () - min(day) OVER () + 1 AS n
    FROM days
), filled AS (
    SELECT p.team, n, x, coalesce(tokens, 0) / 10000 AS y
    FROM (SELECT *, unnest(range(n))::INT AS x FROM periods) AS p
    LEFT JOIN days ON days.team = p.team AND day = first_day + x
), fitted AS (
    SELECT team, n, sum(y) AS spent_usd,
        CASE WHEN n > 1 THEN regr_slope(y, x) ELSE 0 END AS slope,
        CASE WHEN n > 1 THEN regr_intercept(y, x) ELSE sum(y) END AS intercept
    FROM filled
    GROUP BY team, n
)
SELECT team, spent_usd, slope AS trend_usd_per_day,
    greatest(list_sum([intercept + slope * x FOR x IN range(n, n + 30)]), 0) AS next_30_days_usd
FROM fitted
