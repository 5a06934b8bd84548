WITH trials AS (
    SELECT *, unnest([0, 5, 60, 360, 1440]) AS delay_minutes
    FROM funnel_events
    WHERE ts > TIMESTAMP '2000-01-01'
)
SELECT
    publisher_id,
    delay_minutes,
    count(*) AS event_count,
    count(*) FILTER (is_late) AS late_events,
    coalesce(sum(cost) FILTER (is_late), 0) AS late_spend,
    late_events / event_count AS late_share
FROM (SELECT *, ts > hour_start + to_minutes(60 + delay_minutes) AS is_late FROM trials)
GROUP BY publisher_id, delay_minutes
