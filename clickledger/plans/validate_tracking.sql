SELECT
    create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id, ts,
    concat_ws(
        ',',
        CASE WHEN ticks IS NULL THEN 'bad_uuid' END,
        CASE WHEN count(ticks) OVER (PARTITION BY lower(create_time)) > 1 THEN 'repeated_key' END,
        CASE WHEN coalesce(custom_track, '')
            NOT IN ('click', 'conversion', 'qualified', 'unqualified') THEN 'unknown_type' END,
        CASE WHEN NOT isfinite(bid) OR bid < 0 THEN 'bad_bid' END,
        CASE WHEN ts IS NULL OR ts <= TIMESTAMP '2000-01-01' THEN 'bad_ts' END
    ) AS reasons
FROM decoded_tracking
QUALIFY reasons <> ''
