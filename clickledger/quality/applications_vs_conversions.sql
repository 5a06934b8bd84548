WITH tracked AS (
    SELECT job_id, publisher_id, event_date, count(*) AS n
    FROM funnel_events
    WHERE custom_track = 'conversion'
    GROUP BY ALL
),
stored AS (
    SELECT
        coalesce(job_id, 0) AS job_id,
        coalesce(publisher_id, 0) AS publisher_id,
        make_timestamp(epoch_us(created_date))::DATE AS event_date,
        count(*) AS n
    FROM job_application
    WHERE created_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    job_id, publisher_id, event_date,
    coalesce(tracked.n, 0) AS conversions,
    coalesce(stored.n, 0) AS applications,
    conversions - applications AS difference
FROM tracked
FULL JOIN stored USING (job_id, publisher_id, event_date)
