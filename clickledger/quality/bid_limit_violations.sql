SELECT
    publisher_id,
    coalesce(job_id, 0) AS job_id,
    count(*) AS priced_clicks,
    count(*) FILTER (bid < min_bid AND NOT isnan(min_bid)) AS below_min,
    count(*) FILTER (bid > max_bid) AS above_max,
    coalesce(sum(bid - max_bid) FILTER (bid > max_bid), 0) AS overpaid
FROM timed_events
JOIN master_publisher ON id = publisher_id
WHERE custom_track = 'click' AND NOT isnan(bid)
GROUP BY 1, 2
HAVING below_min + above_max > 0
