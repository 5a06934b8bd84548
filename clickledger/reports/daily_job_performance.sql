SELECT
    job_id, event_date, company_id,
    sum(is_click)::BIGINT AS clicks,
    sum(is_conversion)::BIGINT AS conversion,
    sum(is_qualified)::BIGINT AS qualified,
    sum(is_unqualified)::BIGINT AS unqualified,
    count(DISTINCT hour_start) AS active_hours,
    sum(cost) AS spend,
    spend / nullif(clicks, 0) AS cost_per_click,
    conversion / nullif(clicks, 0) AS conversion_rate,
    spend / nullif(qualified, 0) AS cost_per_qualified
FROM funnel_events
LEFT JOIN job ON job.id = job_id
GROUP BY job_id, event_date, company_id
