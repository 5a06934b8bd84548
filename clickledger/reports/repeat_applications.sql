SELECT
    id AS application_id,
    job_id,
    first_value(id) OVER attempts AS first_application_id,
    row_number() OVER attempts AS attempt,
    (epoch_us(created_date) - lag(epoch_us(created_date)) OVER attempts) // 1000000
        AS seconds_since_previous,
    coalesce(publisher_id <> first_value(publisher_id) OVER attempts, false) AS other_publisher
FROM job_application
WHERE trim(email, ' ') <> '' AND job_id IS NOT NULL AND created_date IS NOT NULL
WINDOW attempts AS (PARTITION BY job_id, lower(trim(email, ' ')) ORDER BY created_date, id)
QUALIFY attempt > 1
