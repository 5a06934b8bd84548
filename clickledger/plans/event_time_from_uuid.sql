SELECT
    create_time,
    event_time AS ts,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS ts_text,
    bid, job_id, campaign_id, custom_track, group_id, publisher_id,
    event_date AS "Date",
    hour(event_time)::INT AS "Hour"
FROM decoded_tracking
