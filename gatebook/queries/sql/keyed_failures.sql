-- One row per stored failure, with its day and with folded names.
SELECT * REPLACE (lower(rtrim(host_name, ' ')) AS host_name,
                  lower(rtrim(program_name, ' ')) AS program_name,
                  lower(rtrim(login_name, ' ')) AS login_name),
       event_ts::DATE AS event_date
FROM failure_log_compact
