SELECT server_name, event_kind, reject_reason, count(*) AS n_events,
       min(timestamp_utc) AS first_ts, max(timestamp_utc) AS last_ts,
       n_events / (SELECT count(*) FROM distinct_events e WHERE e.server_name = r.server_name)
           AS server_share
FROM rejected_events r JOIN distinct_events USING (server_name, file_name, file_offset, event_seq)
GROUP BY server_name, event_kind, reject_reason
