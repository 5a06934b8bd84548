SELECT
    job_id, publisher_id, campaign_id, group_id,
    event_date AS "Date",
    hour(event_time)::INT AS "Hour",
    sum(bid) AS spend_hour,
    count(*) AS clicks,
    avg(bid) AS bid_set
FROM funnel_events
WHERE custom_track = 'click'
GROUP BY ALL
