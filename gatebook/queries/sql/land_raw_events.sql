SELECT server_name, timestamp_utc::DATE AS event_date,
       replace(split_part(server_name, '.', 1), '\', '_') AS server_label, count(*) AS n_rows,
       count(DISTINCT (file_name, file_offset, event_seq)) AS n_events,
       coalesce(sum(length(event_data)), 0)::BIGINT AS xml_chars,
       min(timestamp_utc) AS first_ts, max(timestamp_utc) AS last_ts
FROM raw_events
GROUP BY ALL
