-- The hourly fact in the warehouse layout, before the target gives it ids.
SELECT
    NULL::BIGINT AS id,
    job_id,
    "Date" AS dates,
    "Hour" AS hours,
    unqualified AS disqualified_application,
    qualified AS qualified_application,
    conversion, company_id, group_id, campaign_id, publisher_id, bid_set, clicks,
    NULL::BIGINT AS impressions,
    spend_hour, sources
FROM hourly_fact
