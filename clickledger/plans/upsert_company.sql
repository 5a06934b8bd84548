SELECT
    * EXCLUDE (is_stored, file_name, line_no),
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY id) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM company_versions
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY last_modified_date DESC NULLS LAST, is_stored DESC, file_name DESC, line_no DESC
) = 1
