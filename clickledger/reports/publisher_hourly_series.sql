WITH calendar AS (
    SELECT
        publisher_id,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM funnel_events
    GROUP BY publisher_id
),
totals AS (
    SELECT
        publisher_id,
        hour_start,
        count(*) FILTER (is_click = 1) AS clicks,
        count(*) FILTER (is_conversion = 1) AS conversion,
        coalesce(sum(cost), 0) AS spend
    FROM calendar
    LEFT JOIN funnel_events USING (publisher_id, hour_start)
    GROUP BY ALL
)
SELECT
    *,
    last_value(spend / nullif(clicks, 0) IGNORE NULLS) OVER in_order AS last_bid_set,
    (sum(clicks) OVER (in_order ROWS 23 PRECEDING))::BIGINT AS clicks_24h
FROM totals
WINDOW in_order AS (PARTITION BY publisher_id ORDER BY hour_start)
