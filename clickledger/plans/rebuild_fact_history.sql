WITH pieces AS (
    SELECT
        coalesce(job_id, 0) AS job_id,
        coalesce(publisher_id, 0) AS publisher_id,
        coalesce(campaign_id, 0) AS campaign_id,
        coalesce(group_id, 0) AS group_id,
        dates AS "Date",
        hours AS "Hour",
        CASE WHEN NOT isnan(spend_hour) THEN spend_hour ELSE 0 END AS spend_hour,
        coalesce(clicks, 0) AS clicks,
        coalesce(conversion, 0) AS conversion,
        coalesce(qualified_application, 0) AS qualified,
        coalesce(disqualified_application, 0) AS unqualified,
        3 AS preference
    FROM warehouse_events
    WHERE id NOT IN (
        SELECT id FROM check_warehouse_events WHERE rule_name IN ('bad_time', 'superseded')
    )
    UNION ALL BY NAME
    SELECT *, 2 AS preference FROM compact_staged_results
    UNION ALL BY NAME
    SELECT *, 1 AS preference FROM hourly_fact
)
SELECT
    p.job_id, p.publisher_id, p.campaign_id, p.group_id, "Date", "Hour", spend_hour, clicks,
    coalesce(spend_hour / nullif(clicks, 0), 0) AS bid_set,
    conversion, qualified, unqualified,
    'Cassandra' AS sources,
    job.company_id
FROM pieces p
LEFT JOIN job ON job.id = p.job_id
QUALIFY preference = min(preference) OVER (
    PARTITION BY p.job_id, p.publisher_id, p.campaign_id, p.group_id, "Date", "Hour"
)
