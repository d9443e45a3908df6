WITH firsts AS (
    FROM login_combinations
    SEMI JOIN (FROM scan_from_cursor WHERE feed = 'logins')
        USING (server_name, file_name, file_offset, event_seq)
    QUALIFY row_number() OVER (
        PARTITION BY combination ORDER BY event_ts, file_name, file_offset, event_seq) = 1
), staged AS (
    FROM clean_logins SEMI JOIN firsts USING (server_name, file_name, file_offset, event_seq)
)
SELECT server_name, cursors_purged, events_read, events_rejected,
       (SELECT count(*) FROM staged s WHERE s.server_name = r.server_name) AS logins_staged,
       (SELECT count(*) FROM inventory_changes c
        WHERE c.server_name = r.server_name AND change_type = 'updated') AS identities_updated,
       (SELECT count(*) FROM inventory_changes c
        WHERE c.server_name = r.server_name AND change_type = 'inserted') AS identities_inserted,
       cursors_written
FROM run_counts r
WHERE feed = 'logins'
