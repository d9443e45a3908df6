-- The failures of the raw events with folded names.
SELECT * REPLACE (lower(rtrim(host_name, ' ')) AS host_name,
                  lower(rtrim(database_name, ' ')) AS database_name,
                  lower(rtrim(login_name, ' ')) AS login_name)
FROM failed_login_log
