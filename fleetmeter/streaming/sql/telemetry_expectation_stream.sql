WITH verdicts AS (
    SELECT
        received_at::DATE AS arrival_date,
        unnest(['valid_battery', 'complete']) AS rule,
        unnest([
            coalesce(battery_pct BETWEEN 0 AND 100 AND NOT isnan(battery_pct), false),
            location IS NOT NULL AND battery_pct IS NOT NULL
                AND speed_kmh IS NOT NULL AND temperature_c IS NOT NULL
        ]) AS holds
    FROM vehicle_logs
)
SELECT arrival_date, rule, count(*) FILTER (holds) AS passed, count(*) FILTER (NOT holds) AS failed
FROM verdicts
GROUP BY arrival_date, rule
