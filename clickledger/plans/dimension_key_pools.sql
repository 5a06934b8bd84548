SELECT pool, key_id, count(*) AS weight, weight / sum(count(*)) OVER (PARTITION BY pool) AS share
FROM (
    SELECT 'job' AS pool, id AS key_id FROM job
    UNION ALL SELECT 'campaign', campaign_id FROM job
    UNION ALL SELECT 'group', group_id FROM job
    UNION ALL SELECT DISTINCT 'publisher', id FROM master_publisher
)
WHERE key_id IS NOT NULL
GROUP BY pool, key_id
