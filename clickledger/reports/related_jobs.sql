WITH applicants AS (
    SELECT job_id, user_id, count(*) OVER (PARTITION BY job_id) AS users
    FROM job_application
    WHERE job_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY job_id, user_id
),
pairs AS (
    SELECT
        a.job_id,
        b.job_id AS related_job_id,
        count(*) AS shared_applicants,
        count(*) / (a.users + b.users - count(*)) AS similarity
    FROM applicants a
    JOIN applicants b ON a.user_id = b.user_id AND a.job_id <> b.job_id
    GROUP BY a.job_id, b.job_id, a.users, b.users
    HAVING count(*) >= 2
)
SELECT
    job_id,
    (row_number() OVER (PARTITION BY job_id ORDER BY similarity DESC, related_job_id))::INT
        AS related_rank,
    related_job_id, shared_applicants, similarity
FROM pairs
QUALIFY related_rank <= 5
