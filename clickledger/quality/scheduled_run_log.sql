WITH scheduled AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTE, ts - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTE AS run_time,
        CASE WHEN ticks IS NOT NULL
            AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
        THEN (
            coalesce(job_id, 0), coalesce(publisher_id, 0), coalesce(campaign_id, 0),
            coalesce(group_id, 0), hour_start
        ) END AS fact_key
    FROM decoded_tracking
    WHERE ts > TIMESTAMP '2000-01-01'
)
SELECT
    run_time,
    count(*) AS rows_read,
    count(*) - count(ticks) AS invalid_rows,
    count(DISTINCT fact_key) AS keys_touched,
    count(DISTINCT fact_key) FILTER (first_run < run_time) AS keys_reopened,
    count(DISTINCT event_date) FILTER (fact_key IS NOT NULL) AS dates_touched,
    max(ts) AS next_cursor
FROM (SELECT *, min(run_time) OVER (PARTITION BY fact_key) AS first_run FROM scheduled)
GROUP BY run_time
