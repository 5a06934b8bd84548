WITH files AS (
    SELECT
        file_name,
        count(*) FILTER (line_no > 1) AS data_lines,
        list(line ORDER BY line) FILTER (line_no > 1) AS content
    FROM staged_result_csv
    GROUP BY file_name
),
loads AS (
    SELECT
        file_name,
        count(*) AS lines,
        min("Date") AS first_date,
        max("Date") AS last_date,
        sum(clicks)::BIGINT AS clicks,
        sum(spend_hour) AS spend
    FROM staged_rows
    GROUP BY file_name
)
SELECT
    file_name,
    data_lines,
    coalesce(lines, 0) AS loaded_lines,
    data_lines - loaded_lines AS rejected_lines,
    first_date,
    last_date,
    coalesce(clicks, 0) AS clicks,
    coalesce(spend, 0) AS spend,
    CASE WHEN data_lines > 0 THEN nullif(min(file_name) OVER (PARTITION BY content), file_name) END
        AS rerun_of
FROM files
LEFT JOIN loads USING (file_name)
