-- The events that count, with unknowns as 0 and one 0-or-1 column per type.
SELECT
    *,
    CASE WHEN custom_track = 'click' THEN bid ELSE 0 END AS cost,
    (custom_track = 'click')::INT AS is_click,
    (custom_track = 'conversion')::INT AS is_conversion,
    (custom_track = 'qualified')::INT AS is_qualified,
    (custom_track = 'unqualified')::INT AS is_unqualified
FROM (
    SELECT * REPLACE (
        coalesce(job_id, 0) AS job_id,
        coalesce(publisher_id, 0) AS publisher_id,
        coalesce(campaign_id, 0) AS campaign_id,
        coalesce(group_id, 0) AS group_id,
        CASE WHEN NOT isnan(bid) THEN bid ELSE 0 END AS bid
    )
    FROM timed_events
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
)
