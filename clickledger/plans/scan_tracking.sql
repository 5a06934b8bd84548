SELECT create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id, ts
FROM decoded_tracking
