SELECT * EXCLUDE (files, id)
FROM inventory_after_run
WHERE files = 'current'
  AND server_name IN (SELECT server_name FROM server_list WHERE platform = 'managed')
