WITH applied AS (
    SELECT
        coalesce(job_id, 0) AS job_id,
        coalesce(publisher_id, 0) AS publisher_id,
        id AS application_id,
        is_review, is_match, is_contacted, is_rejected, score
    FROM job_application
    UNION ALL BY NAME
    SELECT job_id, publisher_id, cost FROM funnel_events WHERE custom_track = 'click'
)
SELECT
    coalesce(job.company_id, 0) AS company_id,
    publisher_id,
    count(application_id) AS applications,
    count(*) FILTER (is_review = 1) AS reviewed,
    count(*) FILTER (is_match = 1) AS "matched",
    count(*) FILTER (is_contacted = 1) AS contacted,
    count(*) FILTER (is_rejected = 1) AS rejected,
    avg(score) FILTER (NOT isnan(score)) AS mean_score,
    coalesce(sum(cost), 0) AS spend,
    spend / nullif("matched", 0) AS cost_per_match
FROM applied
LEFT JOIN job ON job.id = job_id
GROUP BY 1, 2
