-- Stated as four aggregates and three full joins, which checks the single-pass job independently.
SELECT
    m.* REPLACE (
        coalesce(spend_hour, 0) AS spend_hour,
        coalesce(clicks, 0) AS clicks,
        coalesce(bid_set, 0) AS bid_set,
        coalesce(conversion, 0) AS conversion,
        coalesce(qualified, 0) AS qualified,
        coalesce(unqualified, 0) AS unqualified
    ),
    'Cassandra' AS sources,
    job.company_id
FROM merge_metrics m
LEFT JOIN job ON job.id = m.job_id
