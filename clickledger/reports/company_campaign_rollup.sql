WITH owned AS (
    SELECT e.*, coalesce(job.company_id, 0) AS company_id
    FROM funnel_events e
    LEFT JOIN job ON job.id = e.job_id
)
SELECT
    CASE grouping(company_id, campaign_id, group_id)
        WHEN 0 THEN 'group' WHEN 1 THEN 'campaign' WHEN 3 THEN 'company' ELSE 'total'
    END AS grain,
    company_id, campaign_id, group_id,
    count(DISTINCT nullif(job_id, 0)) AS jobs,
    sum(is_click)::BIGINT AS clicks,
    sum(is_conversion)::BIGINT AS conversion,
    sum(is_qualified)::BIGINT AS qualified,
    sum(is_unqualified)::BIGINT AS unqualified,
    sum(cost) AS spend,
    coalesce(spend / nullif(clicks, 0), 0) AS bid_set
FROM owned
GROUP BY ROLLUP (company_id, campaign_id, group_id)
HAVING count(*) > 0
