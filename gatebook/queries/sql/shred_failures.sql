SELECT server_name, file_name, file_offset, event_seq, client_hostname, client_app_name, username,
       nt_username, session_nt_username, database_id, event_ts,
       try_cast(nodes['data/error_number/value'] AS INT) AS error_number,
       try_cast(nodes['data/state/value'] AS SMALLINT) AS state,
       nodes['data/message/value'] AS message, nodes['data/destination/text'] AS destination
FROM parsed_events
WHERE event_name = 'error_reported' AND try_cast(nodes['data/severity/value'] AS INT) = 14
  AND error_number = 18456 AND state BETWEEN 2 AND 255
