SELECT
    job_id, publisher_id, e.campaign_id, e.group_id,
    event_date AS "Date",
    hour(event_time)::INT AS "Hour",
    sum(cost) AS spend_hour,
    sum(is_click)::BIGINT AS clicks,
    coalesce(avg(bid) FILTER (is_click = 1), 0) AS bid_set,
    sum(is_conversion)::BIGINT AS conversion,
    sum(is_qualified)::BIGINT AS qualified,
    sum(is_unqualified)::BIGINT AS unqualified,
    'Cassandra' AS sources,
    job.company_id
FROM funnel_events e
LEFT JOIN job ON job.id = e.job_id
WHERE ts > TIMESTAMP '2000-01-01'
GROUP BY ALL
