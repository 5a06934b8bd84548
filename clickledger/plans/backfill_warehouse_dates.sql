SELECT * FROM fresh_rows WHERE dates BETWEEN '2024-01-17' AND '2024-01-23'
UNION ALL
SELECT *
FROM warehouse_events
WHERE dates IS NULL OR dates NOT BETWEEN '2024-01-17' AND '2024-01-23'
