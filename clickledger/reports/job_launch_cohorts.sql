WITH launched AS (
    SELECT *, min(week_start) OVER (PARTITION BY job_id) AS cohort_week
    FROM funnel_events
    WHERE job_id <> 0
),
cohorts AS (SELECT cohort_week, count(DISTINCT job_id) AS cohort_jobs FROM launched GROUP BY ALL)
SELECT
    cohort_week,
    ((week_start - cohort_week) // 7)::INT AS age_weeks,
    cohort_jobs,
    count(DISTINCT job_id) AS active_jobs,
    active_jobs / cohort_jobs AS active_share,
    sum(is_click)::BIGINT AS clicks,
    sum(is_conversion)::BIGINT AS conversion,
    sum(cost) AS spend
FROM launched
JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
