WITH zones AS (
    SELECT
        id AS publisher_id,
        (time_zone[5] || '1')::INT * (time_zone[6:7]::INT * 60 + time_zone[9:10]::INT) AS minutes
    FROM master_publisher
    WHERE regexp_matches(time_zone, '^\(UTC[+-][0-9]{2}:[0-9]{2}\)')
),
cells AS (
    SELECT
        publisher_id,
        isodow(event_time + to_minutes(coalesce(minutes, 0)))::INT AS local_weekday,
        hour(event_time + to_minutes(coalesce(minutes, 0)))::INT AS local_hour,
        minutes IS NOT NULL AS zone_known,
        sum(is_click)::BIGINT AS clicks,
        sum(is_conversion)::BIGINT AS conversion,
        sum(cost) AS spend
    FROM funnel_events
    LEFT JOIN zones USING (publisher_id)
    GROUP BY ALL
)
SELECT *, clicks / nullif(sum(clicks) OVER (PARTITION BY publisher_id), 0) AS click_share
FROM cells
