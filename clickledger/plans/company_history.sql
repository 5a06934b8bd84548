WITH dated AS (
    SELECT *, (name, status, manage_type, flat_rate, percentage_of_click) AS terms
    FROM company_versions
    WHERE last_modified_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, last_modified_date ORDER BY is_stored DESC, file_name DESC, line_no DESC
    ) = 1
),
changes AS (
    SELECT *
    FROM dated
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY id ORDER BY last_modified_date)
)
SELECT
    id AS company_id,
    last_modified_date AS valid_from,
    lead(last_modified_date) OVER (PARTITION BY id ORDER BY last_modified_date) AS valid_to,
    name, status, manage_type, flat_rate, percentage_of_click
FROM changes
