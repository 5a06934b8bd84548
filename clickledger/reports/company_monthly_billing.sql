WITH charges AS (
    SELECT
        job_id,
        lower(create_time) AS click,
        date_trunc('month', event_time)::DATE AS month_start,
        min(CASE WHEN NOT isnan(bid) THEN bid ELSE 0 END) AS charge,
        count(*) - 1 AS repeats
    FROM timed_events
    WHERE custom_track = 'click'
    GROUP BY ALL
)
SELECT
    company.id AS company_id,
    month_start,
    count(*) AS billed_clicks,
    sum(repeats)::BIGINT AS repeats_waived,
    sum(charge) AS spend,
    CASE WHEN NOT isnan(flat_rate) THEN flat_rate ELSE 0 END
        + spend * CASE WHEN NOT isnan(percentage_of_click) THEN percentage_of_click ELSE 0 END / 100
        AS fee,
    spend + fee AS amount_due
FROM charges
JOIN job ON job.id = job_id
JOIN company ON company.id = job.company_id
GROUP BY company.id, month_start, flat_rate, percentage_of_click
