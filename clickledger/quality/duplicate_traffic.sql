WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY publisher_id, custom_track, lower(create_time) ORDER BY cost
    ) AS copy
    FROM funnel_events
)
SELECT
    event_date,
    publisher_id,
    count(*) AS event_count,
    count(*) FILTER (copy > 1) AS repeated_events,
    count(*) FILTER (copy > 1 AND is_click = 1) AS repeated_clicks,
    count(*) FILTER (copy > 1 AND is_conversion = 1) AS repeated_conversions,
    sum(cost) AS spend,
    sum(cost) FILTER (copy = 1) AS spend_without_repeats
FROM numbered
GROUP BY ALL
