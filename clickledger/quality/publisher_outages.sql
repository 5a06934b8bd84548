WITH gaps AS (
    SELECT
        publisher_id,
        lag(event_time) OVER (PARTITION BY publisher_id ORDER BY event_time) AS silent_from,
        event_time AS silent_until,
        date_diff('second', silent_from, silent_until) AS silent_seconds
    FROM timed_events
    WHERE publisher_id <> 0
    QUALIFY silent_seconds >= 10800
)
SELECT g.*, count(*) FILTER (e.publisher_id NOT IN (0, g.publisher_id)) AS other_events
FROM gaps g
LEFT JOIN timed_events e ON e.event_time > g.silent_from AND e.event_time < g.silent_until
GROUP BY ALL
