SELECT create_time, event_time AS ts, bid, job_id, campaign_id, custom_track, group_id, publisher_id
FROM timed_events
