WITH job_weeks AS (
    SELECT company_id, week_start, job_id, count(*) AS clicks, sum(bid) AS spend
    FROM funnel_events
    JOIN job ON job.id = job_id
    WHERE custom_track = 'click' AND company_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    company_id,
    week_start,
    (row_number() OVER (company_week ORDER BY round(spend, 4) DESC, job_id))::INT AS job_rank,
    job_id, clicks, spend,
    spend / nullif(sum(spend) OVER company_week, 0) AS spend_share
FROM job_weeks
WINDOW company_week AS (PARTITION BY company_id, week_start)
QUALIFY job_rank <= 5
