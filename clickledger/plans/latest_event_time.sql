SELECT
    coalesce(strftime(max(event_time), '%Y-%m-%d %H:%M:%S'), '2000-01-01 00:00:00') AS latest_time
FROM timed_events
