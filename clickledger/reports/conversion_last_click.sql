WITH conversions AS (
    SELECT DISTINCT
        job_id, publisher_id, lower(create_time) AS conversion_key, event_time AS conversion_time
    FROM funnel_events
    WHERE custom_track = 'conversion' AND job_id <> 0 AND publisher_id <> 0
),
clicks AS (
    SELECT job_id, publisher_id, event_time, max({'key': lower(create_time), 'bid': bid}) AS click
    FROM funnel_events
    WHERE custom_track = 'click'
    GROUP BY ALL
),
matched AS (
    SELECT v.*, click, date_diff('second', c.event_time, conversion_time) AS delay
    FROM conversions v
    ASOF LEFT JOIN clicks c
        ON c.job_id = v.job_id AND c.publisher_id = v.publisher_id AND conversion_time >= event_time
)
SELECT
    * EXCLUDE (click, delay),
    CASE WHEN delay <= 86400 THEN click.key END AS click_key,
    CASE WHEN delay <= 86400 THEN click.bid END AS click_bid,
    CASE WHEN delay <= 86400 THEN delay END AS delay_seconds
FROM matched
