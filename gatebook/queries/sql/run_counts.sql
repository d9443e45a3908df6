-- The counts that the reports of both jobs have, for a run at 2024-01-31 00:01.
SELECT server_name, feed,
       (SELECT count(*) FROM cursor_log c
        WHERE c.server_name = p.server_name AND c.feed = p.feed
          AND c.timestamp_utc < '2024-01-30' AND c.timestamp_utc < p.cursor_ts) AS cursors_purged,
       (SELECT count(*) FROM scan_from_cursor b
        WHERE b.server_name = p.server_name AND b.feed = p.feed) AS events_read,
       (SELECT count(*)
        FROM scan_from_cursor b
        JOIN rejected_events USING (server_name, file_name, file_offset, event_seq)
        WHERE b.server_name = p.server_name AND b.feed = p.feed
          AND event_kind IN ('unreadable', left(b.feed, -1))) AS events_rejected,
       (SELECT count(*) FROM cursor_advance c
        WHERE c.server_name = p.server_name AND c.feed = p.feed AND is_new) AS cursors_written
FROM resume_points p
