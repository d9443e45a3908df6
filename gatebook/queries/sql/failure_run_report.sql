WITH valid AS (
    FROM failed_login_log
    SEMI JOIN (FROM scan_from_cursor WHERE feed = 'failures')
        USING (server_name, file_name, file_offset, event_seq)
), counted AS (
    SELECT *, (SELECT count(*) FROM valid v WHERE v.server_name = r.server_name) AS n_valid,
           (SELECT count(*) FROM process_failures f
            WHERE f.server_name = r.server_name AND is_new) AS failures_appended
    FROM run_counts r
    WHERE feed = 'failures'
)
SELECT server_name, cursors_purged, events_read, events_rejected,
       events_read - events_rejected - n_valid AS events_filtered,
       n_valid - failures_appended AS already_stored, failures_appended, cursors_written
FROM counted
