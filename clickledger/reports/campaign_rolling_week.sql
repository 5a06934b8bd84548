WITH days AS (
    SELECT
        campaign_id, event_date,
        sum(is_click) AS clicks, sum(is_conversion) AS conversion, sum(cost) AS spend
    FROM funnel_events
    GROUP BY ALL
),
lookback AS (
    SELECT earlier.* REPLACE (d.event_date AS event_date), d.event_date - earlier.event_date AS age
    FROM days d
    JOIN days earlier USING (campaign_id)
    WHERE age BETWEEN 0 AND 13
)
SELECT
    campaign_id,
    event_date,
    (sum(clicks) FILTER (age < 7))::BIGINT AS clicks_7d,
    (sum(conversion) FILTER (age < 7))::BIGINT AS conversion_7d,
    sum(spend) FILTER (age < 7) AS spend_7d,
    coalesce(sum(spend) FILTER (age >= 7), 0) AS prior_spend_7d,
    CASE WHEN round(prior_spend_7d, 4) <> 0 THEN spend_7d / prior_spend_7d END AS spend_ratio,
    spend_7d / nullif(conversion_7d, 0) AS cost_per_conversion_7d
FROM lookback
GROUP BY campaign_id, event_date
