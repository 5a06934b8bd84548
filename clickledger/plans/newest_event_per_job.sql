SELECT
    coalesce(e.job_id, 0) AS job_id,
    lower(e.create_time) AS create_time,
    event_time,
    date_diff('second', event_time, max(event_time) OVER ()) AS idle_seconds
FROM timed_events e
QUALIFY row_number() OVER (
    PARTITION BY coalesce(e.job_id, 0) ORDER BY ticks DESC, lower(e.create_time) DESC
) = 1
