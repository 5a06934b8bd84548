WITH matches AS (
    SELECT f.* REPLACE (w.id AS id)
    FROM fresh_rows f
    LEFT JOIN warehouse_events w
        ON f.job_id = coalesce(w.job_id, 0)
        AND f.publisher_id = coalesce(w.publisher_id, 0)
        AND f.campaign_id = coalesce(w.campaign_id, 0)
        AND f.group_id = coalesce(w.group_id, 0)
        AND f.dates = w.dates
        AND f.hours = w.hours
)
SELECT *, CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM matches
QUALIFY row_number() OVER (
    PARTITION BY job_id, publisher_id, campaign_id, group_id, dates, hours ORDER BY id DESC
) = 1
UNION ALL
SELECT *, 'kept' FROM warehouse_events ANTI JOIN matches USING (id)
