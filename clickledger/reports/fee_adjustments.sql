WITH charges AS (
    SELECT
        job.company_id,
        job_id,
        lower(create_time) AS click,
        event_date,
        min(CASE WHEN NOT isnan(bid) THEN bid ELSE 0 END) AS charge
    FROM timed_events
    JOIN job ON job.id = job_id
    WHERE custom_track = 'click'
    GROUP BY ALL
),
rated AS (
    SELECT
        c.*,
        t.id IS NOT NULL AS has_statement,
        CASE WHEN NOT isnan(t.percentage_of_click) THEN t.percentage_of_click ELSE 0 END AS billed,
        CASE
            WHEN h.company_id IS NULL THEN billed
            WHEN NOT isnan(h.percentage_of_click) THEN h.percentage_of_click
            ELSE 0
        END AS due
    FROM charges c
    LEFT JOIN company t ON t.id = c.company_id
    LEFT JOIN company_history h
        ON h.company_id = c.company_id
        AND h.valid_from < event_date
        AND event_date <= coalesce(h.valid_to, 'infinity')
)
SELECT
    company_id,
    date_trunc('month', event_date)::DATE AS month_start,
    sum(charge) AS spend,
    bool_or(has_statement) AS was_billed,
    sum(charge * billed / 100) AS billed_fee,
    sum(charge * due / 100) AS due_fee,
    due_fee - billed_fee AS adjustment
FROM rated
GROUP BY company_id, month_start
