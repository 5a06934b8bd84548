WITH assignments AS (
    SELECT user_id, company_id, count(*) OVER (PARTITION BY company_id) AS users
    FROM user_client_assignee
    WHERE is_active = 1 AND user_id IS NOT NULL AND company_id IS NOT NULL
    GROUP BY user_id, company_id
),
totals AS (
    SELECT company_id, count(DISTINCT job.id) AS jobs, sum(is_click) AS clicks, sum(cost) AS spend
    FROM job
    LEFT JOIN funnel_events ON job_id = job.id
    GROUP BY company_id
)
SELECT
    user_id,
    count(*) AS companies,
    coalesce(sum(t.jobs), 0)::BIGINT AS jobs,
    coalesce(sum(t.clicks), 0)::BIGINT AS clicks,
    coalesce(sum(t.spend), 0) AS spend,
    coalesce(sum(t.spend / users), 0) AS credited_spend
FROM assignments
LEFT JOIN totals t USING (company_id)
GROUP BY user_id
