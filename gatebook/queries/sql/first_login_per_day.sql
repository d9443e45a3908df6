WITH firsts AS (
    FROM login_combinations
    QUALIFY row_number() OVER (
        PARTITION BY combination ORDER BY event_ts, file_name, file_offset, event_seq) = 1
)
SELECT * EXCLUDE (id, spelling) RENAME (rule_fingerprint AS fingerprint)
FROM keyed_logins SEMI JOIN firsts USING (server_name, file_name, file_offset, event_seq)
