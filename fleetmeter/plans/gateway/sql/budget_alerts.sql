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
), running AS (
    SELECT team, day, strftime(day, '%Y-%m') AS month,
        sum(tokens) OVER (PARTITION BY team, strftime(day, '%Y-%m') ORDER BY day) AS spent
    FROM days
), budgets AS (
    SELECT team, strftime(last_day(day) + 1, '%Y-%m') AS month, sum(tokens) AS budget
    FROM days
    GROUP BY 1, 2
)
SELECT team, month, threshold_pct, min(day) AS alert_date, arg_min(spent, day) / 10000 AS spent_usd,
    budget / 10000 AS budget_usd
FROM (SELECT *, unnest([80, 100]) AS threshold_pct FROM running JOIN budgets USING (team, month))
WHERE budget > 0 AND spent * 100 >= budget * threshold_pct
GROUP BY team, month, threshold_pct, budget
