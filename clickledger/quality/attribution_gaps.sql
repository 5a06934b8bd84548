SELECT
    event_date,
    publisher_id,
    count(*) AS event_count,
    count(*) FILTER (job_id = 0) AS no_job,
    count(*) FILTER (job_id <> 0 AND job.id IS NULL) AS unknown_job,
    count(job.id) FILTER (e.campaign_id <> coalesce(job.campaign_id, 0)) AS wrong_campaign,
    count(job.id) FILTER (e.group_id <> coalesce(job.group_id, 0)) AS wrong_group,
    coalesce(sum(cost) FILTER (company_id IS NULL), 0) AS unbilled_spend
FROM funnel_events e
LEFT JOIN job ON job.id = nullif(e.job_id, 0)
GROUP BY ALL
