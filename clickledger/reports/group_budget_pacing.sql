WITH days AS (
    SELECT group_id, event_date, sum(bid) AS spend
    FROM funnel_events
    WHERE custom_track = 'click'
    GROUP BY ALL
)
SELECT
    days.*,
    sum(spend) OVER (PARTITION BY group_id ORDER BY event_date) AS spend_to_date,
    CASE WHEN NOT isnan(budget_group) THEN budget_group END AS budget,
    CASE WHEN budget > 0 THEN spend_to_date / budget END AS used_share,
    round(spend_to_date, 4) > budget AS over_budget
FROM days
JOIN job_group ON id = group_id
