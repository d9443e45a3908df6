-- The clean logins with folded names.
SELECT unnest(id), file_name, file_offset, event_seq, event_ts, event_date FROM keyed_logins
