SELECT id, 'bad_time' AS rule_name
FROM warehouse_events
WHERE dates IS NULL OR hours IS NULL OR hours NOT BETWEEN 0 AND 23
UNION ALL
SELECT id, 'superseded'
FROM warehouse_events
WHERE dates IS NOT NULL AND hours IS NOT NULL
QUALIFY id < max(id) OVER (
    PARTITION BY
        coalesce(job_id, 0), coalesce(publisher_id, 0), coalesce(campaign_id, 0),
        coalesce(group_id, 0), dates, hours
)
UNION ALL
SELECT id, 'spend_mismatch'
FROM warehouse_events
WHERE abs(
    CASE WHEN NOT isnan(spend_hour) THEN spend_hour ELSE 0 END
    - coalesce(clicks, 0) * CASE WHEN NOT isnan(bid_set) THEN bid_set ELSE 0 END
) > 0.005
UNION ALL
SELECT w.id, 'wrong_company'
FROM warehouse_events w
JOIN job ON job.id = w.job_id
WHERE job.company_id IS DISTINCT FROM w.company_id
