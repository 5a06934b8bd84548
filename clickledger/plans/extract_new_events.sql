SELECT * FROM scan_tracking WHERE ts > TIMESTAMP '2024-02-12 09:30:00'
