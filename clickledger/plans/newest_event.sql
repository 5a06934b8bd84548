SELECT lower(create_time) AS create_time, event_time
FROM timed_events
ORDER BY ticks DESC, 1 DESC
LIMIT 1
