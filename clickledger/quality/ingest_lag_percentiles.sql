WITH lags AS (
    SELECT
        event_date,
        date_diff('second', event_time, date_trunc('second', ts)) AS delay,
        count(*) OVER (PARTITION BY event_date ORDER BY delay) AS at_or_below,
        count(*) OVER (PARTITION BY event_date) AS event_count
    FROM timed_events
    WHERE ts > TIMESTAMP '2000-01-01'
)
SELECT
    event_date,
    event_count,
    count(*) FILTER (delay < 0) AS early_events,
    min(delay) FILTER (at_or_below * 100 >= event_count * 50) AS p50_lag,
    min(delay) FILTER (at_or_below * 100 >= event_count * 95) AS p95_lag,
    min(delay) FILTER (at_or_below * 100 >= event_count * 99) AS p99_lag,
    max(delay) AS max_lag
FROM lags
GROUP BY ALL
