WITH bids AS (
    SELECT job_id, publisher_id, hour_start, bid, count(*) AS n
    FROM funnel_events
    WHERE custom_track = 'click' AND bid > 0 AND isfinite(bid) AND job_id <> 0 AND publisher_id <> 0
    GROUP BY ALL
),
prices AS (
    SELECT job_id, publisher_id, hour_start, first(bid ORDER BY n DESC, bid) AS price, sum(n) AS n
    FROM bids
    GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY job_id, publisher_id ORDER BY hour_start)
        - row_number() OVER (PARTITION BY job_id, publisher_id, price ORDER BY hour_start) AS island
    FROM prices
)
SELECT
    job_id,
    publisher_id,
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    price,
    lag(price) OVER (PARTITION BY job_id, publisher_id ORDER BY min(hour_start)) AS previous_price,
    sum(n)::BIGINT AS clicks
FROM islands
GROUP BY job_id, publisher_id, price, island
