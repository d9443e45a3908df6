-- The pending events when managed servers show only their active files.
FROM scan_current_file
UNION ALL
FROM scan_from_cursor
WHERE server_name NOT IN (SELECT server_name FROM server_list WHERE platform = 'managed')
