WITH judged AS (
    SELECT
        *,
        id IN (SELECT id FROM check_warehouse_events WHERE rule_name = 'spend_mismatch') AS is_off
    FROM warehouse_events
    WHERE id NOT IN (
        SELECT id FROM check_warehouse_events WHERE rule_name IN ('bad_time', 'superseded')
    )
)
SELECT judged.* EXCLUDE (is_off) REPLACE (
    CASE WHEN job.id IS NULL THEN judged.company_id ELSE job.company_id END AS company_id,
    CASE
        WHEN NOT is_off THEN bid_set
        WHEN NOT isnan(spend_hour) THEN spend_hour / clicks
        ELSE 0
    END AS bid_set
)
FROM judged
LEFT JOIN job ON job.id = judged.job_id
WHERE NOT is_off OR clicks <> 0
