SELECT server_name, file_name, file_offset, event_seq,
       row_number() OVER (
           PARTITION BY server_name ORDER BY event_ts, fingerprint, file_name, file_offset, event_seq
       ) AS sort_position,
       event_ts, fingerprint, host_name, program_name, login_name
FROM first_login_per_day
