SELECT * EXCLUDE (copies),
       (row_number() OVER (
           PARTITION BY server_name ORDER BY (event_ts, file_name, file_offset, event_seq) DESC
       ))::INT AS row_rank
FROM failure_log_compact
QUALIFY row_rank <= 100
