-- The staged lines that load, typed.
WITH numbers AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(f AS DOUBLE)) THEN f END
            FOR f IN fields
        ] AS number
    FROM line_fields
    WHERE kind = 'fact' AND len(fields) = 14
),
wholes AS (
    SELECT
        *,
        [
            CASE WHEN TRY_CAST(n AS DECIMAL(38, 19)) % 1 = 0 AND n::DOUBLE = trunc(n::DOUBLE)
                THEN TRY_CAST(TRY_CAST(n AS DECIMAL(38, 19)) AS BIGINT) END
            FOR n IN number
        ] AS whole
    FROM numbers
),
typed AS (
    SELECT
        file_name,
        line_no,
        whole[1] AS job_id,
        whole[2] AS publisher_id,
        whole[3] AS campaign_id,
        whole[4] AS group_id,
        TRY_CAST(regexp_extract(fields[5], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS "Date",
        CASE WHEN whole[6] BETWEEN 0 AND 23 THEN whole[6]::INT END AS "Hour",
        number[7]::DOUBLE AS spend_hour,
        whole[8] AS clicks,
        number[9]::DOUBLE AS bid_set,
        whole[10] AS conversion,
        whole[11] AS qualified,
        whole[12] AS unqualified,
        nullif(fields[13], '') AS sources,
        whole[14] AS company_id
    FROM wholes
    WHERE fields[14] = '' OR whole[14] IS NOT NULL
)
SELECT * FROM typed WHERE COLUMNS(* EXCLUDE (sources, company_id)) IS NOT NULL
