SELECT
    * REPLACE (
        make_timestamp(epoch_us(created_date)) AS created_date,
        make_timestamp(epoch_us(last_modified_date)) AS last_modified_date
    ),
    true AS is_stored
FROM company
UNION ALL BY NAME
SELECT *, false AS is_stored FROM import_company_csv
