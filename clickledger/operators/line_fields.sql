-- The data lines of both kinds of CSV file, split into fields; no fields if the quoting is broken.
SELECT
    *,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-3], '""', '"') ELSE raw[1:-2] END
        FOR raw IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
FROM (
    SELECT 'fact' AS kind, * FROM staged_result_csv
    UNION ALL
    SELECT 'company', * FROM company_csv
)
WHERE line_no > 1
