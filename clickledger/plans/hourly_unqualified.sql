SELECT
    job_id, publisher_id, campaign_id, group_id,
    event_date AS "Date",
    hour(event_time)::INT AS "Hour",
    count(*) AS unqualified
FROM funnel_events
WHERE custom_track = 'unqualified'
GROUP BY ALL
