-- Every tracking row with the time inside its key, which is null if the key is invalid.
SELECT
    *,
    CAST(event_time AS DATE) AS event_date,
    CAST(date_trunc('week', event_time) AS DATE) AS week_start,
    date_trunc('hour', event_time) AS hour_start
FROM (
    SELECT
        * REPLACE (make_timestamp(epoch_us(ts)) AS ts),
        CASE WHEN regexp_full_match(
            create_time,
            '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'
        ) THEN CAST('0x' || create_time[16:18] || create_time[10:13] || create_time[1:8] AS BIGINT)
        END AS ticks,
        TIMESTAMP '1582-10-15' + to_microseconds(ticks // 10000000 * 1000000) AS event_time
    FROM tracking
)
