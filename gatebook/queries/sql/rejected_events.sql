WITH verdicts AS (
    SELECT server_name, file_name, file_offset, event_seq,
           'unreadable' AS event_kind, 'bad_xml' AS reject_reason
    FROM distinct_events
    ANTI JOIN parsed_events USING (server_name, file_name, file_offset, event_seq)
    UNION ALL
    SELECT server_name, file_name, file_offset, event_seq, 'login', reject_reason
    FROM named_logins
    WHERE NOT is_pooled
    UNION ALL
    SELECT server_name, file_name, file_offset, event_seq, 'failure', reject_reason
    FROM named_failures
)
SELECT verdicts.*, event_data
FROM verdicts JOIN distinct_events USING (server_name, file_name, file_offset, event_seq)
WHERE reject_reason IS NOT NULL
