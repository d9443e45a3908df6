SELECT server_name, file_name, file_offset, event_seq,
       (row_number() OVER (
           PARTITION BY server_name ORDER BY timestamp_utc, file_name, file_offset, event_seq
       ))::INT AS row_rank,
       timestamp_utc, event_data
FROM scan_from_cursor
WHERE feed = 'failures'
QUALIFY row_rank <= 10
