SELECT
    job_id, publisher_id, campaign_id, group_id, "Date", "Hour",
    sum(s.spend_hour) AS spend_hour,
    sum(s.clicks)::BIGINT AS clicks,
    coalesce(sum(s.spend_hour) / nullif(sum(s.clicks), 0), 0) AS bid_set,
    sum(conversion)::BIGINT AS conversion,
    sum(qualified)::BIGINT AS qualified,
    sum(unqualified)::BIGINT AS unqualified,
    max(sources) AS sources,
    max(company_id) AS company_id,
    count(*) AS pieces
FROM staged_rows s
WHERE file_name IN (SELECT file_name FROM audit_staged_files WHERE rerun_of IS NULL)
GROUP BY ALL
