SELECT
    create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id, ts,
    greatest(event_date, ts::DATE) AS retention_date,
    CASE WHEN retention_date < DATE '2024-03-01' THEN 'archive' ELSE 'live' END AS tier
FROM decoded_tracking
