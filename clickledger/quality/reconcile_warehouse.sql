WITH stored AS (
    SELECT
        coalesce(job_id, 0) AS job_id,
        coalesce(publisher_id, 0) AS publisher_id,
        coalesce(campaign_id, 0) AS campaign_id,
        coalesce(group_id, 0) AS group_id,
        dates,
        hours,
        sum(coalesce(clicks, 0))::BIGINT AS clicks,
        sum(coalesce(conversion, 0))::BIGINT AS conversion,
        sum(CASE WHEN NOT isnan(spend_hour) THEN spend_hour ELSE 0 END) AS spend_hour
    FROM warehouse_events
    WHERE dates IS NOT NULL AND hours IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT
    job_id, publisher_id, campaign_id, group_id, dates, hours,
    f.clicks AS log_clicks,
    s.clicks AS warehouse_clicks,
    f.conversion AS log_conversion,
    s.conversion AS warehouse_conversion,
    f.spend_hour AS log_spend,
    s.spend_hour AS warehouse_spend,
    CASE
        WHEN s.clicks IS NULL THEN 'missing'
        WHEN f.clicks IS NULL THEN 'extra'
        WHEN f.clicks = s.clicks AND f.conversion = s.conversion
            AND abs(f.spend_hour - s.spend_hour) < 0.005 THEN 'equal'
        ELSE 'different'
    END AS status
FROM fresh_rows f
FULL JOIN stored s USING (job_id, publisher_id, campaign_id, group_id, dates, hours)
WHERE dates IN (SELECT dates FROM fresh_rows INTERSECT SELECT dates FROM stored)
