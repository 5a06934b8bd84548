WITH named AS (
    SELECT
        job_id, campaign_id, group_id, count(*) AS events, sum(cost) AS spend,
        count(*) FILTER (campaign_id <> 0 OR group_id <> 0) AS votes
    FROM funnel_events
    WHERE job_id <> 0 AND job_id NOT IN (SELECT id FROM job)
    GROUP BY ALL
)
SELECT
    job_id,
    nullif(n.campaign_id, 0) AS campaign_id,
    nullif(n.group_id, 0) AS group_id,
    coalesce(job_group.company_id, (
        SELECT min(company_id) FROM job
        WHERE job.campaign_id = nullif(n.campaign_id, 0)
        HAVING count(DISTINCT company_id) = 1
    )) AS company_id,
    (sum(events) OVER one_job)::BIGINT AS event_count,
    votes / nullif(sum(votes) OVER one_job, 0) AS agreement,
    sum(n.spend) OVER one_job AS spend
FROM named n
LEFT JOIN job_group ON job_group.id = nullif(n.group_id, 0)
WINDOW one_job AS (PARTITION BY job_id)
QUALIFY row_number() OVER (
    PARTITION BY job_id
    ORDER BY votes DESC, n.campaign_id = 0 OR n.group_id = 0, n.campaign_id, n.group_id
) = 1
