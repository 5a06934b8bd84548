SELECT
    lower(e.create_time) AS create_time,
    bid, campaign_id, custom_track, group_id, job_id, publisher_id, ts
FROM timed_events e
QUALIFY row_number() OVER (
    PARTITION BY lower(e.create_time)
    ORDER BY
        ts DESC NULLS LAST,
        bid DESC NULLS LAST,
        campaign_id DESC NULLS LAST,
        custom_track DESC NULLS LAST,
        group_id DESC NULLS LAST,
        job_id DESC NULLS LAST,
        publisher_id DESC NULLS LAST
) = 1
