SELECT server_name, database_id, count(*) AS n_events, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts
FROM rejected_events JOIN parsed_events USING (server_name, file_name, file_offset, event_seq)
WHERE reject_reason = 'unknown_database' AND database_id IS NOT NULL
GROUP BY ALL
