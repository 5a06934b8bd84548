SELECT id AS job_id, id AS company_id FROM company WHERE id >= 0
