WITH items AS (
    SELECT id AS publisher_id, unnest(json_extract(data_sharing, '$[*].id')) AS listed
    FROM master_publisher
    WHERE json_valid(data_sharing)
),
grants AS (
    SELECT DISTINCT publisher_id, TRY_CAST(listed AS BIGINT) AS company_id
    FROM items
    WHERE json_type(listed) IN ('BIGINT', 'UBIGINT') AND company_id IS NOT NULL
),
owned AS (SELECT e.*, company_id FROM funnel_events e JOIN job ON job.id = e.job_id)
SELECT
    g.*,
    company.name AS company_name,
    count(*) FILTER (is_click = 1) AS clicks,
    count(*) FILTER (is_conversion = 1) AS conversion,
    count(*) FILTER (is_qualified = 1) AS qualified,
    count(*) FILTER (is_unqualified = 1) AS unqualified,
    coalesce(sum(cost), 0) AS spend
FROM grants g
LEFT JOIN owned USING (publisher_id, company_id)
LEFT JOIN company ON company.id = g.company_id
GROUP BY ALL
