FROM registered_rows
WHERE registered_at >= '2023-12-04 06:00:00' AND registered_at < '2023-12-18 18:00:00'
