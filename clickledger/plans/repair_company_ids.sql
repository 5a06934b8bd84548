SELECT
    file_name, line_no, job_id,
    s.company_id AS old_company_id,
    job.company_id AS new_company_id,
    spend_hour
FROM staged_rows s
LEFT JOIN job ON job.id = s.job_id
WHERE s.company_id IS DISTINCT FROM job.company_id
