WITH totals AS (
    SELECT
        coalesce(p.id, e.publisher_id) AS publisher_id,
        publisher_name,
        count(DISTINCT nullif(job_id, 0)) AS jobs,
        count(*) FILTER (is_click = 1) AS clicks,
        count(*) FILTER (is_conversion = 1) AS conversion,
        count(*) FILTER (is_qualified = 1) AS qualified,
        count(*) FILTER (is_unqualified = 1) AS unqualified,
        coalesce(sum(cost), 0) AS spend
    FROM funnel_events e
    FULL JOIN master_publisher p ON p.id = e.publisher_id
    GROUP BY 1, 2
)
SELECT
    *,
    spend / nullif(sum(spend) OVER (), 0) AS spend_share,
    spend / nullif(conversion, 0) AS cost_per_conversion,
    qualified / nullif(qualified + unqualified, 0) AS qualified_share,
    CASE WHEN conversion > 0
        THEN (rank() OVER (ORDER BY round(cost_per_conversion, 6) NULLS LAST))::INT END AS cost_rank
FROM totals
