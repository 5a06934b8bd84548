WITH fact AS (SELECT * REPLACE (coalesce(company_id, 0) AS company_id) FROM hourly_fact)
SELECT
    f.*,
    CASE WHEN p.id IS NULL THEN 'Unknown' ELSE p.publisher_name END AS publisher_name,
    CASE WHEN g.id IS NULL THEN 'Unknown' ELSE g.name END AS group_name,
    CASE
        WHEN h.company_id IS NOT NULL THEN h.name
        WHEN c.id IS NOT NULL THEN c.name
        ELSE 'Unknown'
    END AS company_name,
    h.valid_from AS company_valid_from
FROM fact f
LEFT JOIN master_publisher p ON p.id = f.publisher_id
LEFT JOIN job_group g ON g.id = f.group_id
LEFT JOIN company c ON c.id = f.company_id
LEFT JOIN company_history h
    ON h.company_id = f.company_id
    AND f."Date" + to_hours(f."Hour") < coalesce(h.valid_to, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY f.job_id, f.publisher_id, f.campaign_id, f.group_id, f."Date", f."Hour"
    ORDER BY h.valid_from
) = 1
