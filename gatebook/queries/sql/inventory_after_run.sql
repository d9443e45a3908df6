-- The inventory after a run over all rollover files, over the current files, and by platform.
WITH batches AS (
    SELECT 'rollover' AS files, * FROM scan_from_cursor
    UNION ALL
    SELECT 'current', * FROM scan_current_file
    UNION ALL
    SELECT 'by platform', * FROM scan_by_platform
), sightings AS (
    SELECT files, keyed_logins.*, event_ts AS seen_at
    FROM keyed_logins JOIN batches USING (server_name, file_name, file_offset, event_seq)
    WHERE feed = 'logins'
    UNION ALL BY NAME
    SELECT unnest(['rollover', 'current', 'by platform']) AS files, * FROM stored_sightings
)
SELECT server_name, host_name, program_name, database_name, nt_user_name, login_name,
       original_login_name, is_dac, seen_at AS first_seen,
       first(seen_at) OVER (PARTITION BY files, id ORDER BY seen_at::DATE DESC, seen_at)
           AS last_seen,
       rule_fingerprint AS fingerprint, files, id
FROM sightings
QUALIFY row_number() OVER (PARTITION BY files, id ORDER BY seen_at, spelling) = 1
