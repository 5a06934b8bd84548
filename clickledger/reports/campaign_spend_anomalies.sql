WITH days AS (
    SELECT campaign_id, event_date, sum(bid) AS spend
    FROM funnel_events
    WHERE custom_track = 'click' AND campaign_id <> 0
    GROUP BY ALL
),
calendar AS (
    SELECT
        campaign_id,
        unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM days
    GROUP BY campaign_id
),
baselines AS (
    SELECT
        campaign_id,
        event_date,
        coalesce(days.spend, 0) AS spend,
        list(coalesce(days.spend, 0)) OVER (
            PARTITION BY campaign_id ORDER BY event_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM calendar
    LEFT JOIN days USING (campaign_id, event_date)
    QUALIFY len(baseline) = 14
),
means AS (SELECT *, list_sum(baseline) / 14 AS baseline_mean FROM baselines),
spreads AS (
    SELECT *, sqrt(list_sum([(x - baseline_mean) ** 2 FOR x IN baseline]) / 13) AS baseline_stddev
    FROM means
    WHERE isfinite(baseline_mean)
)
SELECT * EXCLUDE (baseline), (spend - baseline_mean) / baseline_stddev AS z_score
FROM spreads
WHERE baseline_stddev > 0.001 AND round(abs(z_score), 6) >= 3
