WITH observed AS (
    SELECT publisher_id, job_id, hour_start, ln(avg(bid)) AS x, ln(count(*)) AS y
    FROM funnel_events
    WHERE custom_track = 'click' AND bid > 0 AND isfinite(bid) AND job_id <> 0 AND publisher_id <> 0
    GROUP BY ALL
),
centred AS (
    SELECT publisher_id, job_id, x - avg(x) OVER per_job AS dx, y - avg(y) OVER per_job AS dy
    FROM observed
    WINDOW per_job AS (PARTITION BY publisher_id, job_id)
)
SELECT
    publisher_id,
    count(*) AS observations,
    count(DISTINCT job_id) AS jobs,
    CASE
        WHEN sum(dx * dx) < 1e-9 THEN NULL
        WHEN abs(sum(dx * dy)) < 1e-9 THEN 0
        ELSE sum(dx * dy) / sum(dx * dx)
    END AS elasticity
FROM centred
GROUP BY publisher_id
