SELECT
    job_id, publisher_id, campaign_id, group_id,
    event_date AS "Date",
    hour(event_time)::INT AS "Hour",
    count(*) AS qualified
FROM funnel_events
WHERE custom_track = 'qualified'
GROUP BY ALL
