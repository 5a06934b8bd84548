WITH texts AS (
    SELECT file_name, line_no, [nullif(field, '') FOR field IN fields] AS f
    FROM line_fields
    WHERE kind = 'company' AND len(fields) = 18
)
SELECT
    file_name,
    line_no,
    f[1]::BIGINT AS id,
    f[2] AS created_by,
    f[3]::TIMESTAMP AS created_date,
    f[4] AS last_modified_by,
    TRY_CAST(f[5] AS TIMESTAMP) AS last_modified_date,
    f[6]::INT AS is_active,
    f[7] AS name,
    f[8]::INT AS is_agree_conditon,
    f[9]::INT AS is_agree_sign_deal,
    f[10] AS sign_deal_user,
    f[11]::BIGINT AS billing_id,
    f[12]::INT AS manage_type,
    f[13]::INT AS customer_type,
    f[14]::INT AS status,
    f[15]::BIGINT AS publisher_id,
    f[16]::DOUBLE AS flat_rate,
    f[17]::DOUBLE AS percentage_of_click,
    f[18] AS logo
FROM texts
WHERE f[1] IS NOT NULL AND NOT list_contains(
    [
        regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
        FOR x IN [f[1], f[11], f[15]] IF x IS NOT NULL
    ] || [
        regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INT) IS NOT NULL
        FOR x IN [f[6], f[8], f[9], f[12], f[13], f[14]] IF x IS NOT NULL
    ] || [
        regexp_full_match(x, '[0-9.eE+-]+') AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)
        FOR x IN [f[16], f[17]] IF x IS NOT NULL
    ] || [
        regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            AND TRY_CAST(x AS TIMESTAMP) IS NOT NULL
        FOR x IN [f[3], f[5]] IF x IS NOT NULL
    ],
    false
)
