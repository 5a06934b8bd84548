SELECT *
FROM hourly_clicks
FULL JOIN hourly_conversions USING (job_id, publisher_id, campaign_id, group_id, "Date", "Hour")
FULL JOIN hourly_qualified USING (job_id, publisher_id, campaign_id, group_id, "Date", "Hour")
FULL JOIN hourly_unqualified USING (job_id, publisher_id, campaign_id, group_id, "Date", "Hour")
