SELECT source_column, missing_id, count(*) AS row_count
FROM (
    SELECT 'tracking.job_id' AS source_column, t.job_id AS missing_id
    FROM tracking t ANTI JOIN job d ON d.id = t.job_id
    UNION ALL SELECT 'tracking.publisher_id', t.publisher_id
    FROM tracking t ANTI JOIN master_publisher d ON d.id = t.publisher_id
    UNION ALL SELECT 'tracking.group_id', t.group_id
    FROM tracking t ANTI JOIN job_group d ON d.id = t.group_id
    UNION ALL SELECT 'job_application.job_id', t.job_id
    FROM job_application t ANTI JOIN job d ON d.id = t.job_id
    UNION ALL SELECT 'job_application.publisher_id', t.publisher_id
    FROM job_application t ANTI JOIN master_publisher d ON d.id = t.publisher_id
    UNION ALL SELECT 'job.group_id', t.group_id
    FROM job t ANTI JOIN job_group d ON d.id = t.group_id
    UNION ALL SELECT 'job.company_id', t.company_id
    FROM job t ANTI JOIN company d ON d.id = t.company_id
)
WHERE missing_id <> 0
GROUP BY ALL
